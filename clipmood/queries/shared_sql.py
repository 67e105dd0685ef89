"""Shared DuckDB common table expressions (CTEs) used to build the queries' SQL statements."""

# Requires raw_texts(raw). Defines tokens(raw, place, token) and cleaned(raw, n_tokens, clean).
CLEANING_CTES = """
tokens AS (
    SELECT raw, place, coalesce(lemma, word) AS token
    FROM (
        SELECT raw, lower(unnest(found)) AS word, generate_subscripts(found, 1) AS place
        FROM (SELECT DISTINCT raw, regexp_extract_all(raw, '[A-Za-z'']+') AS found FROM raw_texts)
    )
    ANTI JOIN stop_words USING (word)
    LEFT JOIN lemmas USING (word)
    WHERE token NOT IN ('cq', 'rg', 'bb')
),
cleaned AS MATERIALIZED (
    SELECT raw, count(*) AS n_tokens,
           CASE WHEN count(*) >= 3 THEN string_agg(token, ' ' ORDER BY place) END AS clean
    FROM tokens GROUP BY raw
)"""

# Requires cleaned. Defines vectors(text_id, clean, vector).
VECTOR_CTES = """
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, clean, string_split(clean, ' ') AS words
    FROM (SELECT DISTINCT clean FROM cleaned WHERE clean IS NOT NULL)
),
components AS (
    SELECT text_id, axis, sum(component::DOUBLE) / any_value(n) AS mean
    FROM (
        SELECT text_id, n, unnest(embedding) AS component, generate_subscripts(embedding, 1) AS axis
        FROM (SELECT text_id, len(words) AS n, unnest(words) AS word FROM texts)
        JOIN word_vectors USING (word)
    )
    GROUP BY text_id, axis
),
vectors AS MATERIALIZED (
    SELECT text_id, clean, coalesce(known, list_resize([]::DOUBLE[], 100, 0)) AS vector
    FROM texts
    LEFT JOIN (SELECT text_id, list(mean ORDER BY axis) AS known FROM components GROUP BY text_id)
        USING (text_id)
)"""

_FORWARD_PASS_CTES = """
shapes AS (
    SELECT model_name, depth, layers[depth + 1] AS n_out, depth = len(layers) - 1 AS is_last,
           (layers[depth] + 1) * layers[depth + 1] AS size,
           sum(size) OVER (PARTITION BY model_name ORDER BY depth) - size AS start
    FROM (SELECT model_name, layers, unnest(range(1, len(layers))) AS depth FROM networks)
),
units AS MATERIALIZED (
    SELECT model_name, depth, is_last, (place - start) % n_out AS unit,
           list(weight ORDER BY place) AS weights
    FROM (
        SELECT model_name, unnest(weights) AS weight, generate_subscripts(weights, 1) - 1 AS place
        FROM networks
    )
    JOIN shapes USING (model_name)
    WHERE place >= start AND place < start + size
    GROUP BY ALL
),
signals(model_name, text_id, depth, is_output, signal) AS (
    SELECT model_name, text_id, 1::BIGINT, false, list_append(vector, 1) FROM vectors, networks
    UNION ALL
    SELECT model_name, text_id, depth + 1, is_last,
           list_append(list(if(is_last, total, 1 / (1 + exp(-total))) ORDER BY unit), 1)
    FROM (
        SELECT model_name, text_id, depth, is_last, unit, list_dot_product(signal, weights) AS total
        FROM signals JOIN units USING (model_name, depth)
    )
    GROUP BY model_name, text_id, depth, is_last
),
scores AS MATERIALIZED (
    SELECT model_name, clean, p, list_position(p, list_max(p)) - 1 AS prediction,
           ['positive', 'negative', 'normal'][list_position(p, list_max(p))] AS sentiment
    FROM (
        SELECT model_name, text_id, list_transform(raised, lambda e: e / list_sum(raised)) AS p
        FROM (
            SELECT *, list_transform(signal[:3], lambda s: exp(s - list_max(signal[:3]))) AS raised
            FROM signals WHERE is_output
        )
    )
    JOIN texts USING (text_id)
)"""

# Requires cleaned. Defines vectors and scores(model_name, clean, p, prediction, sentiment).
DEFAULT_SCORES_CTES = f"""{VECTOR_CTES},
networks AS (FROM saved_networks WHERE model_name = 'mlp_layers100_200_3'),{_FORWARD_PASS_CTES}"""
ALL_SCORES_CTES = f"""{VECTOR_CTES},
networks AS (FROM saved_networks),{_FORWARD_PASS_CTES}"""

_WITH = """WITH RECURSIVE
classes(number, category, class_name) AS (
    VALUES (0, 1, 'positive'), (1, -1, 'negative'), (2, 0, 'normal')
),"""

_STARS_TO_CATEGORY = "CASE WHEN stars <= 2 THEN -1 WHEN stars = 3 THEN 0 ELSE 1 END"

# pooled: union of all sources; by_source: deduplicated per source; corpus: deduplicated across sources.
WITH_CORPUS = f"""{_WITH}
pooled AS (
    SELECT 'short_posts' AS source, clean_text, category, NULL::TIMESTAMP AS posted_at
    FROM short_posts
    UNION ALL SELECT 'forum_comments', clean_comment, category, NULL FROM forum_comments
    UNION ALL SELECT 'reviews', text, {_STARS_TO_CATEGORY}, posted_at FROM reviews
),
raw_texts AS (SELECT clean_text AS raw FROM pooled),{CLEANING_CTES},
by_source AS (
    SELECT DISTINCT source, clean_text, category, clean, n_tokens, number AS truth, class_name,
           ('0x' || substr(md5(clean), 1, 8))::BIGINT AS text_hash,
           if(text_hash % 10 < 7, 'train', 'test') AS side
    FROM pooled JOIN classes USING (category) JOIN cleaned ON raw = clean_text
    WHERE clean IS NOT NULL
),
corpus AS (SELECT DISTINCT * EXCLUDE (source) FROM by_source)"""

# labelled_reviews: every review with its category, true class and cleaned text.
WITH_REVIEWS = f"""{_WITH}
raw_texts AS (SELECT text AS raw FROM reviews),{CLEANING_CTES},
labelled_reviews AS (
    SELECT reviews.*, category, number AS truth, coalesce(n_tokens, 0) AS n_tokens, clean
    FROM reviews JOIN classes ON category = {_STARS_TO_CATEGORY} LEFT JOIN cleaned ON raw = text
)"""

# videos: the valid rows of described_videos with their cleaned texts.
WITH_VIDEOS = f"""{_WITH}
shortened AS (
    SELECT * REPLACE (
        replace(summary, 'In the video,', '') AS summary,
        replace(object_text, 'The video', '') AS object_text
    ), summary AS stored_summary
    FROM described_videos
),
raw_texts AS (SELECT unnest([summary, object_text]) AS raw FROM shortened),{CLEANING_CTES},
videos AS (
    SELECT shortened.*, s.clean, o.clean AS object_clean,
           list_sort(list_filter(list_distinct(string_split(o.clean, ' ')), lambda w: w NOT IN (
               'video', 'appear', 'show', 'hold', 'possibly', 'engage', 'wear', 'scene', 'black',
               'suggest', 'likely', 'casual', 'content', 'close', 'talk', 'setting', 'provide',
               'person'
           ))) AS object_words
    FROM shortened JOIN cleaned s ON s.raw = summary JOIN cleaned o ON o.raw = object_text
    WHERE s.clean IS NOT NULL AND o.clean IS NOT NULL AND play_count IS NOT NULL
      AND comment_count IS NOT NULL AND digg_count IS NOT NULL AND share_count IS NOT NULL
)"""

# scored: valid videos with the default network's scores; latest: each video's latest scored scrape.
WITH_SCORED_VIDEOS = f"""{WITH_VIDEOS},{DEFAULT_SCORES_CTES},
scored AS (FROM videos JOIN scores USING (clean)),
latest AS (
    FROM scored QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY scraped_at DESC NULLS LAST, result_id DESC
    ) = 1
),
amounts AS (
    SELECT result_id, sentiment, p,
           unnest(['play_count', 'comment_count', 'digg_count', 'share_count']) AS counter,
           unnest([play_count, comment_count, digg_count, share_count]) AS amount
    FROM scored
)"""

# humans, machines: the cleaned summaries; pairs: humans left-joined to machines on video URL.
WITH_PAIRS = f"""{_WITH}
human_texts AS (
    SELECT summary_id, web_video_url, replace(summary_from_human, 'The video shows', '') AS raw
    FROM human_summaries
),
machine_texts AS (
    SELECT result_id, web_video_url, replace(summary, 'In the video,', '') AS raw
    FROM described_videos
),
raw_texts AS (SELECT raw FROM human_texts UNION ALL SELECT raw FROM machine_texts),{CLEANING_CTES},
humans AS (FROM human_texts LEFT JOIN cleaned USING (raw)),
machines AS (FROM machine_texts LEFT JOIN cleaned USING (raw)),
pairs AS (
    SELECT summary_id, result_id, h.clean AS human_clean, m.clean AS machine_clean
    FROM humans h LEFT JOIN machines m ON h.web_video_url IS NOT DISTINCT FROM m.web_video_url
)"""

# Cosine similarity of h.vector and m.vector, or 0 if either is a zero vector.
COSINE_SIMILARITY = """if(
    list_dot_product(h.vector, h.vector) * list_dot_product(m.vector, m.vector) = 0,
    0, list_cosine_similarity(h.vector, m.vector)
)"""

# Requires pairs and vectors. Defines similarities.
SIMILARITIES_CTE = f"""
similarities AS (
    SELECT pairs.*, {COSINE_SIMILARITY} AS similarity
    FROM pairs
    LEFT JOIN vectors h ON h.clean = human_clean LEFT JOIN vectors m ON m.clean = machine_clean
)"""

SENTIMENT_COUNTS = """count(*) FILTER (sentiment = 'positive') AS n_positive,
       count(*) FILTER (sentiment = 'negative') AS n_negative,
       count(*) FILTER (sentiment = 'normal') AS n_normal"""

ACCURACY_AND_LOSS = """avg((prediction = truth)::INT) AS accuracy,
       avg(-ln(greatest(p[truth + 1], 1e-15))) AS log_loss"""
