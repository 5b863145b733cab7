SELECT * FROM deduplicated
