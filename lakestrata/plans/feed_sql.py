"""Reference SQL (DuckDB dialect) for the feed reports, used to test them.

Each constant computes, over the raw tables registered as views by name,
what the report of the same name returns.  Shared pieces are common table
expressions composed below.  Instants stay ``TIMESTAMPTZ``; UTC hours and
days are taken with ``AT TIME ZONE 'UTC'`` so the session zone never
matters.
"""

# Every post element with its page's run columns.
_POSTS = """
elements AS (
    SELECT search_term, extract_date, page_token, fetched_at, unnest(data) AS p FROM feed_pages
), posts AS (
    SELECT
        search_term, extract_date, page_token, fetched_at,
        p.id AS id,
        p.author_id AS author_id,
        p.conversation_id AS conversation_id,
        p.created_at AS created_at,
        p.in_reply_to_user_id AS in_reply_to_user_id,
        p.lang AS lang,
        p.text AS text,
        p.public_metrics IS NULL AS metrics_missing,
        p.public_metrics.like_count AS like_count,
        p.public_metrics.quote_count AS quote_count,
        p.public_metrics.reply_count AS reply_count,
        p.public_metrics.retweet_count AS retweet_count
    FROM elements
)"""

# The date written at the start of a creation-time text.
_CREATED_DATE = """CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T| |$)')
    THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"""

# The instant of a yyyy-MM-ddTHH:mm:ss.SSSSSS+hhmm text.
_CREATED_TS = """CASE WHEN regexp_full_match({c},
        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{6}}[+-][0-9]{{4}}')
    THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%f%z') END"""


def created_date_sql(c: str = "created_at") -> str:
    return _CREATED_DATE.format(c=c)


def created_ts_sql(c: str = "created_at") -> str:
    return _CREATED_TS.format(c=c)


# Greatest fetch, then the counter and text tie rule.
_LATEST_FIRST = """ORDER BY fetched_at DESC,
    like_count DESC NULLS LAST, retweet_count DESC NULLS LAST,
    reply_count DESC NULLS LAST, quote_count DESC NULLS LAST,
    search_term ASC NULLS FIRST, text ASC NULLS FIRST,
    author_id ASC NULLS FIRST, conversation_id ASC NULLS FIRST,
    created_at ASC NULLS FIRST, in_reply_to_user_id ASC NULLS FIRST,
    lang ASC NULLS FIRST, extract_date ASC NULLS FIRST"""

# Latest version of each post id.
LATEST = (
    _POSTS
    + f""", latest AS (
    SELECT id, author_id, conversation_id, created_at, in_reply_to_user_id, lang, text,
           like_count, quote_count, reply_count, retweet_count, search_term, extract_date, fetched_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            {_LATEST_FIRST}
        ) AS rn
        FROM posts WHERE id IS NOT NULL
    ) WHERE rn = 1
)"""
)


def _daily_engagement(process_date: str) -> str:
    return (
        "WITH "
        + _POSTS
        + f""", dated AS (SELECT *, {created_date_sql()} AS created_date FROM posts)
SELECT
    created_date,
    count(DISTINCT author_id) AS n_tweets,
    CAST(sum(like_count) AS BIGINT) AS n_like,
    CAST(sum(quote_count) AS BIGINT) AS n_quote,
    CAST(sum(reply_count) AS BIGINT) AS n_reply,
    CAST(sum(retweet_count) AS BIGINT) AS n_retweet,
    strftime(created_date, '%a') AS weekday,
    DATE '{process_date}' AS process_date
FROM dated
GROUP BY created_date
"""
    )


DAILY_ENGAGEMENT_SQL = _daily_engagement("2024-04-01")
DAILY_ENGAGEMENT_RUN_0331_SQL = _daily_engagement("2024-03-31")

PREVIEW_FIRST_10_DAYS_SQL = f"""
SELECT * FROM ({DAILY_ENGAGEMENT_SQL}) ORDER BY created_date ASC NULLS FIRST LIMIT 10
"""

ACTIVE_AUTHORS_SQL = (
    "WITH "
    + _POSTS
    + f""", dated AS (
    SELECT author_id, {created_date_sql()} AS day FROM posts WHERE author_id IS NOT NULL
), spans AS (
    SELECT 'week' AS period, CAST(date_trunc('week', day) AS DATE) AS first_day,
           CAST(date_trunc('week', day) + INTERVAL 6 DAY AS DATE) AS last_day, author_id FROM dated WHERE day IS NOT NULL
    UNION ALL
    SELECT 'month', CAST(date_trunc('month', day) AS DATE), last_day(day), author_id FROM dated WHERE day IS NOT NULL
    UNION ALL
    SELECT 'year', make_date(year(day), 1, 1), make_date(year(day), 12, 31), author_id FROM dated WHERE day IS NOT NULL
    UNION ALL
    SELECT 'all', (SELECT min(day) FROM dated), (SELECT max(day) FROM dated), author_id FROM dated WHERE day IS NOT NULL
)
SELECT period, first_day, last_day, count(DISTINCT author_id) AS n_authors FROM spans GROUP BY ALL
"""
)

SILVER_POSTS_SQL = (
    "WITH "
    + _POSTS
    + """
SELECT author_id, conversation_id, created_at, id, like_count, quote_count, reply_count,
       retweet_count, text, DATE '2024-04-01' AS process_date
FROM posts
"""
)

SILVER_POSTS_TWO_RUNS_SQL = (
    "WITH "
    + _POSTS
    + """
SELECT author_id, conversation_id, created_at, id, like_count, quote_count, reply_count,
       retweet_count, text, d AS process_date
FROM posts, (VALUES (DATE '2024-04-01'), (DATE '2024-04-02')) AS runs(d)
"""
)

SILVER_POSTS_RUN_0402_SQL = SILVER_POSTS_SQL.replace("DATE '2024-04-01'", "DATE '2024-04-02'")

SILVER_USERS_SQL = """
WITH u AS (SELECT unnest(includes.users) AS x FROM feed_pages)
SELECT x.created_at AS created_at, x.id AS id, x.name AS name, x.username AS username,
       DATE '2024-04-01' AS process_date
FROM u
"""

RUN_REQUEST_PARAMS_SQL = """
WITH runs AS (SELECT DISTINCT search_term, extract_date FROM feed_pages)
SELECT search_term, extract_date,
       strftime(extract_date, '%Y-%m-%d') AS ds,
       strftime(extract_date, '%Y%m%d') AS ds_nodash,
       strftime(extract_date, '%Y-%m-%d') || 'T00:00:00.00Z' AS start_time,
       strftime(extract_date + INTERVAL 1 DAY, '%Y-%m-%d') || 'T00:00:00.00Z' AS end_time,
       'bronze/feed/' || search_term || '/extract_date=' || strftime(extract_date, '%Y-%m-%d')
           || '/' || search_term || '_' || strftime(extract_date, '%Y%m%d') || '.json' AS object_key
FROM runs
"""

POSTS_MENTIONING_BUSIEST_TERM_SQL = (
    "WITH "
    + _POSTS
    + """, busiest AS (
    SELECT search_term AS term FROM feed_pages GROUP BY search_term
    ORDER BY count(*) DESC, search_term LIMIT 1
)
SELECT id, author_id, created_at, text
FROM posts, busiest
WHERE contains(lower(text), lower(term))
"""
)

POSTS_IN_FIRST_FEBRUARY_WEEK_SQL = (
    "WITH "
    + _POSTS
    + f""", timed AS (SELECT id, author_id, created_at, {created_ts_sql()} AS created_ts FROM posts)
SELECT id, author_id, created_at, created_ts FROM timed
WHERE created_ts >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND created_ts < TIMESTAMPTZ '2024-02-08 00:00:00+00'
"""
)

QUARANTINED_POSTS_SQL = (
    "WITH "
    + _POSTS
    + f""", checked AS (
    SELECT search_term, extract_date, fetched_at, id,
        CASE
            WHEN id IS NULL OR id = '' THEN 'missing_id'
            WHEN author_id IS NULL THEN 'missing_author'
            WHEN ({created_ts_sql()}) IS NULL THEN 'bad_created_at'
            WHEN metrics_missing OR like_count IS NULL OR quote_count IS NULL
                 OR reply_count IS NULL OR retweet_count IS NULL THEN 'missing_metrics'
            WHEN like_count < 0 OR quote_count < 0 OR reply_count < 0 OR retweet_count < 0 THEN 'negative_metric'
            WHEN text IS NULL THEN 'missing_text'
        END AS reason
    FROM posts
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""
)

LATEST_POSTS_SQL = "WITH " + LATEST + "\nSELECT * FROM latest\n"

# The whole state at the end of each day with pages, compared with the one before.
POST_CHANGES_SQL = (
    "WITH "
    + _POSTS
    + f""", days AS (
    SELECT DISTINCT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS change_date FROM posts
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY change_date, id {_LATEST_FIRST}) AS rn
    FROM days JOIN posts ON fetched_at AT TIME ZONE 'UTC' < change_date + INTERVAL 1 DAY
    WHERE id IS NOT NULL
), states AS (
    SELECT change_date, id, {{'author_id': author_id, 'conversation_id': conversation_id, 'created_at': created_at,
           'in_reply_to_user_id': in_reply_to_user_id, 'lang': lang, 'text': text, 'like_count': like_count,
           'quote_count': quote_count, 'reply_count': reply_count, 'retweet_count': retweet_count}} AS v
    FROM ranked WHERE rn = 1
), compared AS (
    SELECT *, lag(v) OVER w AS before, row_number() OVER w AS place FROM states WINDOW w AS (PARTITION BY id ORDER BY change_date)
)
SELECT change_date, id, CASE WHEN place = 1 THEN 'insert' ELSE 'update' END AS change, unnest(v)
FROM compared WHERE place = 1 OR v IS DISTINCT FROM before
"""
)

# The gold table of every run from all pages up to it, reduced to stretches of equal values.
ENGAGEMENT_VERSIONS_SQL = (
    "WITH "
    + _POSTS
    + f""", runs AS (
    SELECT DISTINCT extract_date AS run FROM feed_pages
), dated AS (
    SELECT *, {created_date_sql()} AS created_date FROM posts
), gold AS (
    SELECT created_date, run, count(DISTINCT author_id) AS n_tweets,
           CAST(sum(like_count) AS BIGINT) AS n_like, CAST(sum(quote_count) AS BIGINT) AS n_quote,
           CAST(sum(reply_count) AS BIGINT) AS n_reply, CAST(sum(retweet_count) AS BIGINT) AS n_retweet
    FROM runs JOIN dated ON extract_date <= run GROUP BY ALL
), compared AS (
    SELECT *, row(n_tweets, n_like, n_quote, n_reply, n_retweet) AS v, lag(v) OVER w AS before, row_number() OVER w AS place
    FROM gold WINDOW w AS (PARTITION BY created_date ORDER BY run)
), starts AS (
    SELECT * FROM compared WHERE place = 1 OR v IS DISTINCT FROM before
)
SELECT created_date, run AS valid_from, lead(run) OVER (PARTITION BY created_date ORDER BY run) AS valid_to,
       n_tweets, n_like, n_quote, n_reply, n_retweet, strftime(created_date, '%a') AS weekday
FROM starts
"""
)

ENGAGEMENT_BY_TERM_DAY_SQL = (
    "WITH "
    + LATEST
    + f"""
SELECT search_term, {created_date_sql()} AS created_date,
       count(*) AS n_posts, count(DISTINCT author_id) AS n_authors,
       CAST(sum(like_count) AS BIGINT) AS n_like, CAST(sum(quote_count) AS BIGINT) AS n_quote,
       CAST(sum(reply_count) AS BIGINT) AS n_reply, CAST(sum(retweet_count) AS BIGINT) AS n_retweet
FROM latest GROUP BY ALL
"""
)

TOP_3_POSTS_PER_DAY_SQL = (
    "WITH "
    + LATEST
    + f""", scored AS (
    SELECT {created_date_sql()} AS created_date, id, author_id,
           CAST(coalesce(like_count, 0) + coalesce(retweet_count, 0) + coalesce(reply_count, 0)
                + coalesce(quote_count, 0) AS BIGINT) AS engagement
    FROM latest
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY created_date ORDER BY engagement DESC, id ASC) AS INTEGER) AS rank
    FROM scored WHERE created_date IS NOT NULL
)
SELECT created_date, rank, id, author_id, engagement FROM ranked WHERE rank <= 3
"""
)

TOP_5_AUTHORS_PER_TERM_SQL = (
    "WITH "
    + LATEST
    + """, counts AS (
    SELECT search_term, author_id, count(*) AS n_posts FROM latest
    WHERE author_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY search_term ORDER BY n_posts DESC, author_id ASC) AS INTEGER) AS rank
    FROM counts
)
SELECT search_term, rank, author_id, n_posts FROM ranked WHERE rank <= 5
"""
)

CONVERSATION_SUMMARY_SQL = (
    "WITH "
    + LATEST
    + f"""
SELECT conversation_id, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors,
       count(in_reply_to_user_id) AS n_replies,
       min({created_ts_sql()}) AS first_ts, max({created_ts_sql()}) AS last_ts,
       bool_or(coalesce(id = conversation_id, false)) AS root_seen
FROM latest WHERE conversation_id IS NOT NULL GROUP BY conversation_id
"""
)

POSTS_BY_UTC_HOUR_SQL = (
    "WITH "
    + LATEST
    + f""", timed AS (SELECT author_id, {created_ts_sql()} AS ts FROM latest)
SELECT CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, count(*) AS n_posts,
       count(DISTINCT author_id) AS n_authors
FROM timed WHERE ts IS NOT NULL GROUP BY ALL
"""
)

WEEKDAY_PROFILE_SQL = (
    "WITH "
    + LATEST
    + f""", dated AS (SELECT like_count, {created_date_sql()} AS d FROM latest)
SELECT strftime(d, '%a') AS weekday, count(DISTINCT d) AS n_days, count(*) AS n_posts,
       count(*) / count(DISTINCT d) AS avg_posts_per_day, avg(like_count) AS avg_likes_per_post
FROM dated WHERE d IS NOT NULL GROUP BY ALL
"""
)

ENGAGEMENT_BY_LANGUAGE_SQL = (
    "WITH "
    + LATEST
    + """
SELECT lang, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors,
       CAST(sum(like_count) AS BIGINT) AS total_likes, avg(like_count) AS avg_likes
FROM latest GROUP BY lang
"""
)

ROLLING_7D_BY_TERM_SQL = (
    "WITH "
    + LATEST
    + f""", dated AS (
    SELECT search_term, author_id, like_count, {created_date_sql()} AS d FROM latest
), bounds AS (
    SELECT search_term, min(d) AS lo, max(d) AS hi FROM dated WHERE d IS NOT NULL GROUP BY ALL
), days AS (
    SELECT search_term, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
)
SELECT days.search_term, days.day,
       count(dated.d) AS posts_7d,
       CAST(coalesce(sum(dated.like_count), 0) AS BIGINT) AS likes_7d,
       count(DISTINCT dated.author_id) AS authors_7d
FROM days LEFT JOIN dated
  ON dated.search_term = days.search_term AND dated.d BETWEEN days.day - 6 AND days.day
GROUP BY days.search_term, days.day
"""
)

NEW_AUTHORS_PER_DAY_SQL = (
    "WITH "
    + LATEST
    + f""", pairs AS (
    SELECT DISTINCT author_id, {created_date_sql()} AS d FROM latest
), valid AS (SELECT * FROM pairs WHERE d IS NOT NULL AND author_id IS NOT NULL),
firsts AS (SELECT author_id, min(d) AS f FROM valid GROUP BY author_id)
SELECT v.d AS created_date, count(*) AS n_authors, count(*) FILTER (WHERE v.d = f.f) AS n_new
FROM valid v JOIN firsts f USING (author_id) GROUP BY v.d
"""
)

AUTHOR_WEEKLY_RETENTION_SQL = (
    "WITH "
    + LATEST
    + f""", pairs AS (
    SELECT DISTINCT author_id, CAST(date_trunc('week', {created_date_sql()}) AS DATE) AS w FROM latest
    WHERE author_id IS NOT NULL AND ({created_date_sql()}) IS NOT NULL
), cohorts AS (SELECT author_id, min(w) AS cohort_week FROM pairs GROUP BY author_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST((p.w - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(*) AS n_active
FROM pairs p JOIN cohorts c USING (author_id) JOIN sizes s USING (cohort_week)
GROUP BY ALL
"""
)

_USERS = """
u AS (SELECT fetched_at, unnest(includes.users) AS x FROM feed_pages),
users AS (SELECT fetched_at, x.created_at AS created_at, x.id AS id, x.name AS name, x.username AS username FROM u)
"""

LATEST_ACCOUNT_PROFILES_SQL = (
    "WITH "
    + _USERS
    + """, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, name DESC NULLS LAST, username DESC NULLS LAST,
                                 created_at DESC NULLS LAST) AS rn
    FROM users WHERE id IS NOT NULL
), spans AS (
    SELECT id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT name) AS n_names
    FROM users WHERE id IS NOT NULL GROUP BY id
)
SELECT r.id, r.username, r.name, r.created_at, s.first_seen, s.last_seen, s.n_names
FROM ranked r JOIN spans s USING (id) WHERE r.rn = 1
"""
)

ACCOUNT_NAME_HISTORY_SQL = (
    "WITH "
    + _USERS
    + """, obs AS (SELECT DISTINCT id, name, fetched_at FROM users WHERE id IS NOT NULL),
marked AS (
    SELECT *, lag(name) OVER (PARTITION BY id ORDER BY fetched_at, name NULLS FIRST) AS prev,
              row_number() OVER (PARTITION BY id ORDER BY fetched_at, name NULLS FIRST) AS pos
    FROM obs
), starts AS (
    SELECT id, name, fetched_at AS valid_from FROM marked
    WHERE pos = 1 OR prev IS DISTINCT FROM name
)
SELECT id, name, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, name NULLS FIRST) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, name NULLS FIRST) IS NULL AS is_current
FROM starts
"""
)

PAGE_AUTHORS_WITH_DIRECTORY_SQL = (
    "WITH "
    + _POSTS
    + """, pairs AS (
    SELECT DISTINCT search_term, extract_date, page_token, fetched_at, author_id FROM posts
    WHERE author_id IS NOT NULL
)
SELECT p.search_term, p.extract_date, p.page_token, p.fetched_at, a.id, a.username, a.name
FROM pairs p JOIN feed_accounts a ON a.id = p.author_id
"""
)

POSTS_WITH_AUTHOR_PROFILE_SQL = (
    "WITH "
    + LATEST
    + f"""
SELECT l.id, l.author_id, a.username, a.followers_count, a.verified,
       CAST(({created_date_sql('l.created_at')})
            - (CASE WHEN regexp_full_match(substr(a.created_at, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN CAST(try_strptime(substr(a.created_at, 1, 10), '%Y-%m-%d') AS DATE) END)
            AS INTEGER) AS account_age_days
FROM latest l LEFT JOIN feed_accounts a ON a.id = l.author_id
"""
)

THREAD_STARTS_SQL = (
    "WITH "
    + LATEST
    + """
SELECT p.id, p.conversation_id, p.author_id, s.author_id AS started_by, s.like_count AS start_likes
FROM latest p JOIN latest s ON s.id = p.conversation_id
"""
)

ENGAGEMENT_BY_WINDOW_SQL = (
    "WITH "
    + LATEST
    + f""", dated AS (SELECT {created_date_sql()} AS day, like_count FROM latest),
days AS (SELECT DISTINCT day FROM dated WHERE day IS NOT NULL),
windows AS (
    SELECT 'week' AS kind, CAST(date_trunc('week', day) AS DATE) AS first_day,
           CAST(date_trunc('week', day) + INTERVAL 6 DAY AS DATE) AS last_day FROM days
    UNION SELECT 'month', CAST(date_trunc('month', day) AS DATE), last_day(day) FROM days
    UNION SELECT 'last_30_days', day - 29, day FROM days
)
SELECT kind, first_day, last_day, count(*) AS n_posts, CAST(sum(like_count) AS BIGINT) AS n_likes
FROM windows JOIN dated ON day BETWEEN first_day AND last_day GROUP BY ALL
"""
)

BEST_POSTS_PER_QUERY_SQL = (
    "WITH "
    + LATEST
    + r""", split AS (
    SELECT id, regexp_extract_all(lower(text), '[\p{L}\p{Nd}\p{M}]+') AS words FROM latest WHERE text IS NOT NULL
), totals AS (SELECT count(*) AS n_texts, sum(len(words)) / count(*) AS mean_words FROM split),
postings AS (
    SELECT word, id, n_words, count(*) AS n
    FROM (SELECT id, len(words) AS n_words, unnest(words) AS word FROM split) GROUP BY ALL
), spread AS (SELECT word, count(*) AS n_with FROM postings GROUP BY word),
asked AS (
    SELECT DISTINCT search_term || more AS query,
           unnest(regexp_extract_all(lower(search_term || more), '[\p{L}\p{Nd}\p{M}]+')) AS word
    FROM feed_pages, (VALUES (''), (' the new'), (' de la')) AS t(more)
), found AS (
    SELECT query, id, round(sum(ln(1 + (n_texts - n_with + 0.5) / (n_with + 0.5))
                                * 2.2 * n / (n + 0.3 + 0.9 * n_words / mean_words)), 6) AS score
    FROM asked JOIN postings USING (word) JOIN spread USING (word), totals GROUP BY query, id
)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, id) AS INTEGER) AS rank, id, score
FROM found QUALIFY row_number() OVER (PARTITION BY query ORDER BY score DESC, id) <= 10
"""
)

# -- cursor chains ---------------------------------------------------------------------

# One node per (run, page token): the latest fetched row; the start page is the
# latest first page (null token) of the run.
_NODES = """
nodes AS (
    SELECT search_term, extract_date, page_token, next_token, has_meta, result_count, post_ids
    FROM (
        SELECT search_term, extract_date, page_token, meta.next_token AS next_token,
               meta IS NOT NULL AS has_meta, meta.result_count AS result_count,
               list_transform(data, lambda x: {field}) AS post_ids,
               row_number() OVER (
                   PARTITION BY search_term, extract_date, page_token
                   ORDER BY fetched_at DESC, meta.next_token DESC NULLS LAST,
                            meta.result_count DESC NULLS LAST
               ) AS rn
        FROM feed_pages
    ) WHERE rn = 1
)"""


def _chain(max_pages: int, field: str = "x.id") -> str:
    """Pages taken by each run; ``post_ids`` holds the field of their posts."""
    return (
        "WITH RECURSIVE "
        + _NODES.replace("{field}", field)
        + f""", chain AS (
    SELECT search_term, extract_date, page_token, next_token, has_meta, result_count, post_ids,
           1 AS page_no, [page_token] AS seen
    FROM nodes WHERE page_token IS NULL
    UNION ALL
    SELECT n.search_term, n.extract_date, n.page_token, n.next_token, n.has_meta, n.result_count,
           n.post_ids, c.page_no + 1, list_append(c.seen, n.page_token)
    FROM chain c JOIN nodes n
      ON n.search_term = c.search_term AND n.extract_date = c.extract_date AND n.page_token = c.next_token
    WHERE c.has_meta AND c.page_no < {max_pages} AND NOT list_contains(c.seen, n.page_token)
)"""
    )


REPLAY_FIRST_100_PAGES_SQL = (
    _chain(100)
    + """, last AS (SELECT search_term, extract_date, max(page_no) AS last_no FROM chain GROUP BY ALL)
SELECT c.search_term, c.extract_date, CAST(c.page_no AS INTEGER) AS page_no, c.page_token, c.result_count,
       (c.page_no = l.last_no AND c.next_token IS NOT NULL) AS truncated
FROM chain c JOIN last l USING (search_term, extract_date)
"""
)

POSTS_ON_FIRST_3_PAGES_SQL = (
    _chain(3)
    + """
SELECT search_term, extract_date, CAST(page_no AS INTEGER) AS page_no, unnest(post_ids) AS id FROM chain
"""
)

CUT_SEARCHES_AFTER_3_PAGES_SQL = (
    _chain(3, "x.created_at")
    + f""", times AS (
    SELECT search_term, extract_date, {created_ts_sql('c')} AS ts
    FROM (SELECT search_term, extract_date, unnest(post_ids) AS c FROM chain)
), oldest AS (
    SELECT search_term, extract_date, date_trunc('second', min(ts) AT TIME ZONE 'UTC') + INTERVAL 1 SECOND AS cut
    FROM times WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) = extract_date GROUP BY ALL
), ends AS (
    SELECT search_term, extract_date, max(page_no) AS n_pages FROM chain GROUP BY ALL
), last AS (
    SELECT c.* FROM chain c JOIN ends e ON c.search_term = e.search_term AND c.extract_date = e.extract_date
        AND c.page_no = e.n_pages
)
SELECT r.search_term, r.extract_date,
       CASE WHEN EXISTS (SELECT 1 FROM feed_pages f WHERE f.search_term = r.search_term
                         AND f.extract_date = r.extract_date AND f.page_token = l.next_token)
            THEN 'page_cap' ELSE 'lost_cursor' END AS reason,
       CAST(coalesce(l.page_no, 0) AS INTEGER) AS n_pages,
       strftime(r.extract_date, '%Y-%m-%d') || 'T00:00:00.00Z' AS start_time,
       strftime(coalesce(o.cut, r.extract_date + INTERVAL 1 DAY), '%Y-%m-%dT%H:%M:%S') || '.00Z' AS end_time
FROM (SELECT DISTINCT search_term, extract_date FROM feed_pages) r
LEFT JOIN last l USING (search_term, extract_date)
LEFT JOIN oldest o USING (search_term, extract_date)
WHERE l.page_no IS NULL OR NOT l.has_meta OR l.next_token IS NOT NULL
"""
)

RUN_CHAIN_HEALTH_SQL = (
    _chain(1000000)
    + """, last AS (
    SELECT search_term, extract_date, max(page_no) AS chain_pages,
           arg_max(has_meta AND next_token IS NULL, page_no) AS ends_cleanly
    FROM chain GROUP BY ALL
), runs AS (
    SELECT search_term, extract_date, count(*) AS n_page_rows,
           count(DISTINCT fetched_at) FILTER (WHERE page_token IS NULL) AS n_fetches
    FROM feed_pages GROUP BY ALL
)
SELECT r.search_term, r.extract_date, r.n_page_rows, r.n_fetches,
       CAST(coalesce(l.chain_pages, 0) AS BIGINT) AS chain_pages, coalesce(l.ends_cleanly, false) AS ends_cleanly
FROM runs r LEFT JOIN last l USING (search_term, extract_date)
"""
)

# -- first arrival of each post ----------------------------------------------------------------

FIRST_ARRIVAL_POSTS_SQL = (
    "WITH "
    + _POSTS
    + """
SELECT id, author_id, created_at, like_count, fetched_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at ASC, search_term ASC, like_count ASC NULLS FIRST,
                 author_id ASC NULLS FIRST, created_at ASC NULLS FIRST
    ) AS rn
    FROM posts WHERE id IS NOT NULL
) WHERE rn = 1
"""
)

# -- reply graph ---------------------------------------------------------------------------------

REPLY_COMPONENTS_SQL = (
    "WITH RECURSIVE "
    + LATEST
    + """, edges AS (
    SELECT author_id AS u, in_reply_to_user_id AS v FROM latest
    WHERE author_id IS NOT NULL AND in_reply_to_user_id IS NOT NULL AND author_id <> in_reply_to_user_id
    UNION
    SELECT in_reply_to_user_id, author_id FROM latest
    WHERE author_id IS NOT NULL AND in_reply_to_user_id IS NOT NULL AND author_id <> in_reply_to_user_id
), nodes AS (
    SELECT author_id AS node FROM latest WHERE author_id IS NOT NULL
    UNION
    SELECT in_reply_to_user_id FROM latest WHERE in_reply_to_user_id IS NOT NULL
), reach(node, member) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.v FROM reach r JOIN edges e ON e.u = r.member
)
SELECT node AS account_id, min(member) AS component FROM reach GROUP BY node
"""
)

LATE_POSTS_BY_RUN_SQL = (
    "WITH "
    + _POSTS
    + f""", dated AS (SELECT extract_date, {created_date_sql()} AS d FROM posts)
SELECT extract_date, count(*) AS n_posts,
       count(*) FILTER (WHERE d < extract_date) AS n_late,
       count(*) FILTER (WHERE d IS NULL) AS n_undated,
       CAST(max(extract_date - d) FILTER (WHERE d < extract_date) AS INTEGER) AS max_lag_days
FROM dated GROUP BY extract_date
"""
)

PAGE_COUNT_MISMATCHES_SQL = """
SELECT search_term, extract_date, page_token, fetched_at, meta.result_count AS result_count,
       CAST(coalesce(len(data), 0) AS BIGINT) AS n_posts
FROM feed_pages
WHERE meta IS NOT NULL AND meta.result_count IS DISTINCT FROM CAST(coalesce(len(data), 0) AS BIGINT)
"""

LANDED_PAGES_SQL = """
SELECT extract_date, search_term, page_token, fetched_at, data, includes, meta FROM feed_pages
"""

BACKFILL_STATUS_SQL = """
WITH pairs AS (
    SELECT search_term, extract_date, count(*) AS n_pages, CAST(sum(coalesce(len(data), 0)) AS BIGINT) AS n_posts
    FROM feed_pages GROUP BY ALL
), dates AS (
    SELECT CAST(unnest(generate_series(min(extract_date), max(extract_date), INTERVAL 1 DAY)) AS DATE) AS run_date FROM feed_pages
)
SELECT t.search_term, d.run_date, coalesce(n_pages, 0) AS n_pages, coalesce(n_posts, 0) AS n_posts,
       CASE WHEN n_pages IS NULL THEN 'no_pages' WHEN d.run_date < DATE '2024-02-15' THEN 'already_landed' ELSE 'landed' END AS status
FROM (SELECT DISTINCT search_term FROM feed_pages) t CROSS JOIN dates d
LEFT JOIN pairs p ON p.search_term = t.search_term AND p.extract_date = d.run_date
"""
