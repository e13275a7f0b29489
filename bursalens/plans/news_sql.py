"""DuckDB reference SQL for the named news queries.

DuckDB's regex engine never backtracks, so each rule is written here in its simple form: subpatterns
joined by lazy wildcards. These validate the linear-time equivalents that Spark runs.
"""

from bursalens.functions.patterns import one_of
from bursalens.news import cues

_SPACE = r"[\t-\r\x{85}\pZ]"
_WORD = "[A-Z][a-z]+"
_PERSON = f"({_WORD}(?:{_SPACE}{_WORD}){{1,3}})"
_PLACE = f"({_WORD}(?:{_SPACE}{_WORD})*)"
_AMOUNT = [f"[0-9.,]+{_SPACE}*[a-z]*"]
_DOT, _STOP = [r"\."], ["[.,]"]


def _sequence_pattern(*subpatterns) -> str:
    return f"(?i)({'.*?'.join(one_of(alternatives) for alternatives in subpatterns)})"


def _whitespace_separated_pattern(first, second=()) -> list[str]:
    return [f"{one_of(first)}{_SPACE}+{one_of(second)}"]


_NAME_END = one_of(
    [f"{_SPACE}+CATAT", f",{_SPACE}", *cues.HEADLINE_TERMINATORS, r"\n?$"]
)
_HEADLINE = f"(?i)^(.*?){_NAME_END}"
_BODY_COMPANY = rf"(PT{_SPACE}+(?:[A-Za-z]|{_SPACE})+?(?:Tbk\.?|[,(.]))"
_RULES = {
    "news_who_speaker": [
        f"{one_of(cues.SPEECH_VERBS)}{_SPACE}+{_PERSON}",
        f"{_PERSON}{one_of(cues.ROLE_CONNECTORS)}?{_SPACE}+{one_of(cues.ROLES)}",
    ],
    "news_what": [
        _sequence_pattern(cues.REPORTING_VERBS, cues.PROFIT, _AMOUNT, _DOT),
        _sequence_pattern(cues.REVENUE, _AMOUNT, cues.PERIODS, _DOT),
        _sequence_pattern(cues.PERFORMANCE, cues.SENTIMENT_WORDS, _DOT),
    ],
    "news_when": [
        _sequence_pattern(
            _whitespace_separated_pattern(cues.TIME_PREPOSITIONS, cues.PERIODS),
            [r"20\d\d", "Q[1-4]"],
        ),
        _sequence_pattern(cues.MONTHS, [r"20\d\d"]),
    ],
    "news_where": [
        rf"(?:^|[^\pL\pN_])di{_SPACE}+{_PLACE}",
        f"{one_of(cues.LOCATION_NOUNS)}{_SPACE}+pada{_SPACE}+{_PLACE}",
    ],
    "news_why": [
        _sequence_pattern(_whitespace_separated_pattern(cues.CAUSAL_CONNECTORS), _STOP),
        _sequence_pattern(cues.REASONS, cues.COPULAS, _STOP),
        _sequence_pattern(cues.RESULTS, cues.CAUSED_BY, _STOP),
    ],
    "news_how": [
        _sequence_pattern(
            _whitespace_separated_pattern(cues.METHOD_PREPOSITIONS, cues.METHOD_NOUNS),
            _STOP,
        ),
        _sequence_pattern(cues.ACTIONS, cues.ACTION_QUALIFIERS, _STOP),
        _sequence_pattern(cues.IMPROVEMENTS, cues.IMPROVEMENT_TARGETS, _STOP),
    ],
}


def _extract_matches_sql(patterns: list[str]) -> str:
    return ", ".join(
        f"nullif(regexp_extract(konten, '{pattern}', 1), '')" for pattern in patterns
    )


def _summaries_cte(source_table: str) -> str:
    """Build CTEs that add each article's answers and a match list per extractor, with one entry per rule."""
    match_lists_sql = ", ".join(
        f"[{_extract_matches_sql(patterns)}] AS {name}"
        for name, patterns in _RULES.items()
    )
    return rf"""
    headlines AS (
        SELECT *, regexp_replace(judul, '^[A-Za-z]+:{_SPACE}*', '') AS rest,
               regexp_replace(regexp_extract(rest, '{_HEADLINE}', 1), '{_SPACE}+$', '') AS name,
               list_transform(regexp_extract_all(name, '\pL+|\PL+'),
                              lambda run: upper(run[1]) || lower(run[2:])) AS runs,
               CASE WHEN regexp_matches(rest, '{_HEADLINE}')
                    THEN coalesce(array_to_string(runs, ''), '') || ' (' || {_CODE} || ')' END AS named
        FROM {source_table}),
    results AS (
        SELECT *, [named, {_extract_matches_sql([_BODY_COMPANY])}] AS news_who_company, {match_lists_sql} FROM headlines),
    summaries AS (
        SELECT *, coalesce(list_any_value(news_who_company), '{cues.NO_COMPANY}') AS company,
               list_any_value(news_who_speaker) AS speaker,
               coalesce(list_any_value(news_what), judul, '') AS apa,
               concat_ws(', Narasumber: ', company, speaker) AS siapa,
               concat(tanggal_artikel, ', Periode: ' || list_any_value(news_when)) AS kapan,
               coalesce(list_any_value(news_where), '{cues.NO_LOCATION}') AS di_mana,
               coalesce(list_any_value(news_why), '{cues.NO_CAUSE}') AS mengapa,
               coalesce(list_any_value(news_how), '{cues.NO_STRATEGY}') AS bagaimana
        FROM results)"""


_CODE = "upper(nullif(regexp_extract(judul, '^([A-Za-z]{2,5}):', 1), ''))"

ARTICLES = rf"""articles AS (
    SELECT *, {_CODE} AS code,
           try_cast(regexp_extract(tanggal_artikel, '^\d{{4}}-\d\d-\d\d') AS DATE) AS article_day
    FROM (SELECT 'stock' AS feed, * FROM stock_news UNION ALL SELECT 'market', * FROM market_news))"""

_SUMMARIES = f"{ARTICLES}, {_summaries_cte('articles')}"
_ANSWER_COLUMNS = "apa, siapa, kapan, di_mana, mengapa, bagaimana"


def _answer_per_article_sql(answer_expr: str) -> str:
    return f"WITH {_SUMMARIES} SELECT feed, article_id, {answer_expr} FROM summaries"


def _summarized_feed_sql(feed: str) -> str:
    return f"""WITH {_SUMMARIES}
    SELECT article_id, judul, konten, tanggal_artikel, url, scraped_at,
           json_merge_patch('{{}}', to_json(struct_pack(judul, konten, tanggal_artikel)))::VARCHAR
               AS berita_json,
           {_ANSWER_COLUMNS}
    FROM summaries WHERE feed = '{feed}'"""


HEADLINE_COMPANIES = _answer_per_article_sql("named AS company")
COMPANIES = _answer_per_article_sql("company")
SPEAKERS = _answer_per_article_sql("speaker")
STATEMENTS = _answer_per_article_sql("apa")
DATES_WITH_PERIOD = _answer_per_article_sql("kapan")
PLACES = _answer_per_article_sql("di_mana")
CAUSES = _answer_per_article_sql("mengapa")
STRATEGIES = _answer_per_article_sql("bagaimana")
NESTED_SUMMARIES = _answer_per_article_sql(
    """{'Apa': {'value': apa}, 'Siapa': {'value': siapa}, 'Kapan': {'value': kapan},
        'Di mana': {'value': di_mana}, 'Mengapa': {'value': mengapa},
        'Bagaimana': {'value': bagaimana}} AS summary"""
)
SUMMARIZED_STOCK_NEWS = _summarized_feed_sql("stock")
SUMMARIZED_MARKET_NEWS = _summarized_feed_sql("market")

LATEST_STORIES = f"""WITH {_SUMMARIES}
SELECT feed, article_id, url, count(*) OVER story AS versions, {_ANSWER_COLUMNS} FROM summaries
WINDOW story AS (PARTITION BY feed, url, CASE WHEN url IS NULL THEN article_id END)
QUALIFY row_number() OVER (story ORDER BY scraped_at DESC, article_id DESC) = 1"""

PAYLOAD_SUMMARIES = f"""WITH messages AS (
    SELECT payload_id, coalesce(json_type(doc) = 'OBJECT', false) AS readable, doc->>'judul' AS judul,
           doc->>'konten' AS konten, doc->>'tanggal_artikel' AS tanggal_artikel
    FROM (SELECT payload_id, try_cast(payload AS JSON) AS doc FROM news_payloads)),
{_summaries_cte("messages")}
SELECT payload_id, readable, if(readable, COLUMNS({_ANSWER_COLUMNS.split(", ")}), '') FROM summaries"""

DISTINCT_PAYLOAD_SUMMARIES = f"SELECT DISTINCT * FROM ({PAYLOAD_SUMMARIES})"

_EXTRACTORS = ["news_who_company", *_RULES]
RULE_COVERAGE = f"""WITH {_SUMMARIES},
tried AS (
    SELECT feed, unnest({_EXTRACTORS}) AS extractor, unnest([{", ".join(_EXTRACTORS)}]) AS found
    FROM summaries)
SELECT feed, extractor,
       coalesce(list_position([result IS NOT NULL FOR result IN found], true), 0)::INT AS rule_no,
       count(*) AS articles,
       count(*) / sum(count(*)) OVER (PARTITION BY feed, extractor) AS feed_share
FROM tried GROUP BY 1, 2, 3"""

MONTHLY_CODE_COUNTS = f"""WITH {ARTICLES}
SELECT code, date_trunc('month', article_day)::DATE AS period,
       count(*) FILTER (feed = 'stock') AS stock_articles,
       count(*) FILTER (feed = 'market') AS market_articles, count(DISTINCT url) AS stories
FROM articles WHERE code IS NOT NULL AND article_day IS NOT NULL GROUP BY ALL"""

WEEKLY_CODE_COUNTS = f"""WITH {ARTICLES}
SELECT code, article_day - back::INT AS window_start, count(*) AS articles
FROM (SELECT code, article_day, unnest(range(7)) AS back FROM articles)
WHERE code IS NOT NULL AND article_day IS NOT NULL GROUP BY ALL"""

TOP_SPEAKERS = f"""WITH {_SUMMARIES},
quotes AS (
    SELECT code, regexp_replace(speaker, '{_SPACE}', ' ', 'g') AS speaker, count(*) AS articles
    FROM summaries WHERE code IS NOT NULL AND speaker IS NOT NULL GROUP BY 1, 2)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY articles DESC, speaker)::INT AS place,
       speaker, articles
FROM quotes QUALIFY place <= 3"""
