SELECT artwork_title, count(DISTINCT exhibition_title)::BIGINT AS n_exhibitions FROM exhibition_artworks GROUP BY artwork_title
