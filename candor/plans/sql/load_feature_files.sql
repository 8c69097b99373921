SELECT request_id, is_training, id, features FROM valid_feature_lines
