-- uses: usable
-- MurmurHash3, x86 32-bit, seed 42. Terms are ASCII, so their characters are their bytes.
hash_blocks AS (
    SELECT term, [
        list_sum([ascii(term[start + i + 1])::UBIGINT << (8 * i)::UBIGINT FOR i IN range(4)])
            * 3432918353 % 4294967296
        FOR start IN range(0, length(term) + 1, 4)
    ] AS blocks
    FROM (SELECT DISTINCT term FROM text_terms)
),
hash_mixed AS (
    SELECT term,
        [(b * 32768 % 4294967296 + b // 131072) * 461845907 % 4294967296 FOR b IN blocks] AS mixed
    FROM hash_blocks
),
hash_folded AS (
    SELECT term, xor(xor(list_reduce(
        list_prepend(42::HUGEINT, array_pop_back(mixed)),
        lambda h, k: ((xor(h, k) * 8192 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296
    ), mixed[-1]), length(term)) AS h0
    FROM hash_mixed
),
term_buckets AS MATERIALIZED (
    SELECT term, ((if(h3 < 2147483648, h3, h3 - 4294967296) % 8000 + 8000) % 8000)::INT AS bucket
    FROM (
        SELECT term,
            xor(h0, h0 // 65536) * 2246822507 % 4294967296 AS h1,
            xor(h1, h1 // 8192) * 3266489909 % 4294967296 AS h2,
            xor(h2, h2 // 65536) AS h3
        FROM hash_folded
    )
),
text_buckets AS (
    SELECT text, bucket, count(*)::INT AS term_count
    FROM text_terms JOIN term_buckets USING (term)
    GROUP BY ALL
)
