-- Every tick keyed by symbol with its time, open and close.
SELECT symbol, timezone('UTC', ts) AS ts, "open", "close" FROM ticks
