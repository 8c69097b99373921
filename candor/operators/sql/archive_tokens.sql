SELECT * FROM archive_words ANTI JOIN stop_list USING (term)
