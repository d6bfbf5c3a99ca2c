"""Ad-hoc SQL over the lake catalog, answered as JSON.

A request names SQL text (and optionally bound parameters). Errors are
classified the way an HTTP endpoint reports them: a missing argument and a
failing query are the caller's fault (400); a catalog that cannot be
attached and anything unexpected are server faults (500). The caller is
trusted to run SQL, so the text is not restricted; values are bound as
parameters, never pasted into the text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from marquee.functions.records import result_envelope
from marquee.session import use_utc


def run_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """The lazy result of ``query`` in the Spark SQL dialect, with named parameters bound."""
    return spark.sql(query, args=args) if args else spark.sql(query)


def handle_sql_request(spark: SparkSession, request: dict, attach_catalog: Callable[[SparkSession, str], None] | None = None,
                       max_rows: int = 1000, spill_path: str | None = None) -> dict:
    """Answer ``{"query": ..., "catalog": ..., "args": {...}}`` with a status and a JSON body."""
    query = request.get("query")
    catalog = request.get("catalog")
    if not query or (attach_catalog is not None and not catalog):
        return {"statusCode": 400, "body": {"error": "Missing required parameters"}}
    if attach_catalog is not None:
        try:
            attach_catalog(spark, catalog)
        except Exception as exc:
            return {"statusCode": 500, "body": {"error": "Catalog connection failed", "detail": str(exc)}}
    try:
        df = run_sql(spark, query, request.get("args"))
        body = result_envelope(df, max_rows, spill_path)
    except PySparkException as exc:
        return {"statusCode": 400, "body": {"error": "Query execution error", "detail": str(exc)}}
    except Exception as exc:
        return {"statusCode": 500, "body": {"error": "Unexpected error", "detail": str(exc)}}
    return {"statusCode": 200, "body": body}


ANSWER_SCHEMA = "request_id int, status_code int, error string, row_count bigint, column_names array<string>, data_location string"


def answer_requests(spark: SparkSession, requests: dict[int, dict], catalogs: dict[str, str], path: str) -> DataFrame:
    """Answer each request by itself; one row per request says how it went and where its rows are.

    ``catalogs`` maps the names that requests use to catalogs of the session. The rows of an answer are
    written as JSON objects to a folder of their own under ``path``, however many they are.
    """
    def attach(session: SparkSession, name: str) -> None:
        session.catalog.setCurrentCatalog(catalogs[name])

    answers = []
    for number, request in requests.items():
        answer = handle_sql_request(spark, request, attach, max_rows=0, spill_path=f"{path}/request={number}")
        body = answer["body"]
        about = body.get("metadata", {})
        answers.append((number, answer["statusCode"], body.get("error"), about.get("row_count"), about.get("column_names"),
                        about.get("data_location")))
    return spark.createDataFrame(answers, ANSWER_SCHEMA)


# A sample question over the lake: per genre list, its movies' rating volume,
# the rank of each movie inside it, and the genres that have tags too.
GENRE_LEADERS_SQL = """
WITH stats AS (
  SELECT movieid, count(rating) AS n, avg(rating) AS mean FROM ratings GROUP BY movieid),
ranked AS (
  SELECT m.genres, m.movieid, m.title, s.n, s.mean,
         rank() OVER (PARTITION BY m.genres ORDER BY s.n DESC, m.movieid) AS rank_in_genres
  FROM movies m JOIN stats s ON m.movieid = s.movieid)
SELECT genres, movieid, title, n AS total_ratings, mean AS avg_rating, rank_in_genres
FROM ranked WHERE rank_in_genres <= 3
  AND movieid IN (SELECT movieid FROM tags INTERSECT SELECT movieid FROM links)
"""


# With these settings every join reads its rows through iterators that notice a cancelled task, also a cross join.
STOPPABLE_JOINS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.cartesianProductExec.buffer.in.memory.threshold": "0",
}


MOST_CROSS_JOIN_TASKS = 5000


def request_session(spark: SparkSession, query: str) -> SparkSession:
    """A session for one request, whose cross joins take no more than about ``MOST_CROSS_JOIN_TASKS`` tasks.

    A cross join has a task for every combination of its tables' parts. The tables of such a request are therefore
    read in fewer parts the more of them it combines; otherwise the list of tasks alone could fill the memory.
    """
    session = spark.newSession()
    use_utc(session)
    for name, value in STOPPABLE_JOINS.items():
        session.conf.set(name, value)
    joins = session.sql(f"EXPLAIN {query}").first()["plan"].count("CartesianProduct")
    if joins:
        parts = max(1, int(MOST_CROSS_JOIN_TASKS ** (1 / (joins + 1))))
        session.conf.set("spark.sql.files.maxPartitionNum", parts)
        session.conf.set("spark.sql.shuffle.partitions", parts)
    return session


def answer_in_time(spark: SparkSession, requests: dict[int, str], limits: dict[int, float], default_seconds: float = 900) -> DataFrame:
    """Run SQL requests side by side and count their rows; stop those that exceed their limit of seconds.

    Returns ``request_id``, ``status_code`` (200 for an answer, 400 for a failing query, 504 for a stopped one) and
    ``row_count``. The jobs of a request carry a tag of its own, by which they are cancelled until none is left.
    Requests see the catalog but no temporary views, as they run in a session of their own. It broadcasts no table,
    since the tasks of a broadcast cross join would go on after their job is cancelled.
    """
    context = spark.sparkContext

    def count(tag: str, query: str) -> int:
        context.addJobTag(tag)
        return request_session(spark, query).sql(query).count()

    def answer(number: int, query: str) -> tuple[int, int, int | None]:
        tag = f"request-{number}-{uuid.uuid4().hex}"
        with ThreadPoolExecutor(1) as worker:
            running, late = worker.submit(count, tag, query), False
            while not wait([running], timeout=0.5 if late else limits.get(number, default_seconds)).done:
                late = True
                context.cancelJobsWithTag(tag)
        if late:
            return number, 504, None
        if isinstance(running.exception(), PySparkException | Py4JJavaError):
            return number, 400, None
        return number, 200, running.result()

    with ThreadPoolExecutor(max(1, len(requests))) as pool:
        answers = list(pool.map(answer, requests, requests.values()))
    return spark.createDataFrame(answers, "request_id int, status_code int, row_count bigint")
