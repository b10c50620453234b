-- The dense route panel with volumes replaced by their Weibull-noise variant (k = 2, scale 0.1, seed 0).
WITH s AS (SELECT * FROM (__model_splits__)),
n AS (SELECT unique_id, ds, y_aug FROM (__augment_weibull_noise__))
SELECT s.unique_id, s.ds, n.y_aug AS y, s.split FROM s JOIN n USING (unique_id, ds)
