-- One row per benchmark series id (rows sharing an id are copies).
SELECT DISTINCT ON (series_id) * FROM series_packs ORDER BY series_id
