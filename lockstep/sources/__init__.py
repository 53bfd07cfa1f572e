"""Readers of raw inputs and the ``Target`` abstraction used to read and write stores."""
