-- What the main job delivers from the text feed.
WITH judged AS ${text_events}
SELECT * EXCLUDE (part) FROM ${delivered_rows}
