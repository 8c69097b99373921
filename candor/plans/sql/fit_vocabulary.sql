SELECT term, slot, total_count, doc_count, idf FROM archive_vocabulary
