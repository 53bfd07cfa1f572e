"""Every named job that needs only a session and the folder of tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lockstep.plans import activity, changes, drift, keyvalue, loads, messages, relay, restore, stores, users
from lockstep.streaming import drift as copies
from lockstep.streaming import jobs as streams
from lockstep.streaming import relay as numbered

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "parse_event_lines": activity.parse_event_lines,
    "flatten_actors": activity.flatten_actors,
    "flatten_repos": activity.flatten_repos,
    "quarantine_bad_event_lines": activity.quarantine_bad_event_lines,
    "repeated_events": activity.repeated_events,
    "late_archive_lines": activity.late_archive_lines,
    "approx_distinct_users_per_archive": activity.approx_distinct_users_per_archive,
    "check_user_contract": activity.check_user_contract,
    "check_user_contract_32bit": activity.check_user_contract_32bit,
    "check_repo_contract": activity.check_repo_contract,
    "load_quality_by_day": activity.load_quality_by_day,
    "activity_load_users": loads.activity_load_users,
    "activity_load_repositories": loads.activity_load_repositories,
    "load_users_to_three_stores": loads.load_users_to_three_stores,
    "relational_load_difference": loads.relational_load_difference,
    "sampled_reconcile_estimate": loads.sampled_reconcile_estimate,
    "select_load_batch": stores.select_load_batch,
    "untag_target_rows": stores.untag_target_rows,
    "align_read_back": stores.align_read_back,
    "read_user_documents": stores.read_user_documents,
    "compare_document_and_relational": stores.compare_document_and_relational,
    "bucket_checksum_compare": stores.bucket_checksum_compare,
    "lookup_user": stores.lookup_user,
    "verify_seed_user": stores.verify_seed_user,
    "check_user_documents": stores.check_user_documents,
    "refresh_user_target": stores.refresh_user_target,
    "collapse_user_documents": stores.collapse_user_documents,
    "audit_users_across_stores": drift.audit_users_across_stores,
    "repair_drifted_copies": drift.repair_drifted_copies,
    "merge_activity_into_users": users.merge_activity_into_users,
    "undo_user_changes": users.undo_user_changes,
    "restore_damaged_documents": restore.restore_damaged_documents,
    "capture_after_images": changes.capture_after_images,
    "capture_before_images": changes.capture_before_images,
    "verify_capture_replay": changes.verify_capture_replay,
    "change_feed_from_logs": changes.change_feed_from_logs,
    "apply_changes_to_snapshot": changes.apply_changes_to_snapshot,
    "user_change_history": changes.user_change_history,
    "change_volume_by_hour": changes.change_volume_by_hour,
    "compact_change_feed": changes.compact_change_feed,
    "changes_since_cursor": changes.changes_since_cursor,
    "advance_cursor": changes.advance_cursor,
    "late_commits": changes.late_commits,
    "format_log_times": messages.format_log_times,
    "encode_changes": messages.encode_changes,
    "unwrap_payloads": messages.unwrap_payloads,
    "unwrap_payloads_strip": messages.unwrap_payloads_strip,
    "decode_changes": messages.decode_changes,
    "validate_and_route_changes": messages.validate_and_route_changes,
    "quarantine_bad_messages": messages.quarantine_bad_messages,
    "read_topic_offsets": messages.read_topic_offsets,
    "number_messages": messages.number_messages,
    "compare_by_position": messages.compare_by_position,
    "unsent_changes": messages.unsent_changes,
    "message_counts": messages.message_counts,
    "drop_redeliveries": messages.drop_redeliveries,
    "delivery_latency_quantiles": messages.delivery_latency_quantiles,
    "user_key_values": keyvalue.user_key_values,
    "user_key_index": keyvalue.user_key_index,
    "key_value_mutations": keyvalue.key_value_mutations,
    "apply_kv_mutations": keyvalue.apply_kv_mutations,
    "rebuild_key_value_replica": keyvalue.rebuild_key_value_replica,
    "verify_kv_replica": keyvalue.verify_kv_replica,
    "repair_kv_replica": keyvalue.repair_kv_replica,
    "relay_change_log": relay.relay_change_log,
    "resume_relay_after_stop": relay.resume_relay_after_stop,
    "stream_relay_file_log": streams.stream_relay_file_log,
    "stream_changes_to_documents": streams.stream_changes_to_documents,
    "stream_change_counts_by_minute": streams.stream_change_counts_by_minute,
    "stream_drop_redeliveries": streams.stream_drop_redeliveries,
    "stream_delivery_audit": numbered.stream_delivery_audit,
    "stream_key_value_sync": streams.stream_key_value_sync,
    "sync_replicas_stream": streams.sync_replicas_stream,
    "stream_validate_and_route": streams.stream_validate_and_route,
    "stream_audit_with_end_marker": numbered.stream_audit_with_end_marker,
    "stream_store_drift": copies.stream_store_drift,
    "stream_document_sync": numbered.stream_document_sync,
}
