SELECT * FROM parsed_training_lines WHERE verdict = 'good'
