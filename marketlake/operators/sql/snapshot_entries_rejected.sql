-- Snapshot entries without a text id, symbol or name.
SELECT seq, pos, asset_id, reason FROM ({{snapshot_entries}}) e WHERE reason IS NOT NULL
