SELECT row_id, term, term_count, term_count * idf AS weight FROM archive_tokens JOIN archive_vocabulary USING (term)
