-- Every tick keyed by symbol with its absolute volume.
SELECT symbol, timezone('UTC', ts) AS ts, abs(volume) AS abs_volume FROM ticks
