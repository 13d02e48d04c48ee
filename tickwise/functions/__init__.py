"""Column-level building blocks: decoding, time parsing and text formats."""
