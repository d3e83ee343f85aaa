-- The discovery feed with replays removed.
SELECT DISTINCT * FROM components
