-- The value of every record as text.
SELECT decode("value") AS payload FROM tick_messages
