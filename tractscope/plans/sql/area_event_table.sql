-- The flagship per-tract event table.
SELECT * FROM aet
