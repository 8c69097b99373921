SELECT row_id, feature, weight / max(abs(weight)) OVER (PARTITION BY feature) AS scaled FROM archive_features
