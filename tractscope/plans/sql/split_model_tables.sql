-- Seeded 80/20 split of the flagship table.
SELECT * FROM splits
