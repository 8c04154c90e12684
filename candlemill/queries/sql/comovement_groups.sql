WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS peer, sector
    FROM {{correlated_pairs}}
),
reached AS (
    SELECT symbol, peer FROM links
    UNION
    SELECT reached.symbol, links.peer FROM reached JOIN links ON links.symbol = reached.peer
)
SELECT *
FROM (SELECT symbol, min(peer) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol)
JOIN (SELECT symbol, sector, count(*) AS link_count FROM links GROUP BY ALL) USING (symbol)
