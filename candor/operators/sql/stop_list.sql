SELECT DISTINCT lower(word) AS term FROM stop_words
