-- Identified events that were published within an hour after they happened.
SELECT * FROM identified_events WHERE epoch_us(broker_ts) - epoch_us(ts) BETWEEN 0 AND 3600e6
