SELECT count(*)::BIGINT AS n FROM crawl_lines
