-- The ranked predictions of settled races, with the outcome of their latest candidate if any.
WITH outcomes AS {{candidates}}
SELECT ranked.*, prediction_date, row_id, ordre_arrivee, cote_directe
FROM {{rank_predictions}} AS ranked
JOIN stored_predictions USING (race_id, horse_id)
LEFT JOIN (SELECT * FROM outcomes WHERE is_latest) USING (race_id, horse_id)
WHERE race_id IN (SELECT race_id FROM outcomes WHERE is_settled)
