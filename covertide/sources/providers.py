"""Company-data providers, queried by email domain with retries for transient failures."""

import json
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertide.functions.json_text import parse_json_object, get_object_entries
from covertide.operators.ranking import top_per_group
from covertide.storage.scratch import materialize

# Seconds to wait after the first, second and third failed call.
RETRY_DELAYS = (0.2, 0.4, 0.8)


class Provider(Protocol):
    """Provider interface used by the enrichment steps."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each distinct `company_domain`, retrying until success or the attempt limit.

        An optional `earlier_calls` column gives the number of calls previous runs made for the
        domain. The result has `company_domain`, the number of `attempts`, and the `answer` as
        `(key, value)` entries, or null if every call failed.
        """


@dataclass(frozen=True)
class CallableProvider:
    """Live provider that calls a function on the executors to fetch each domain's company data.

    A call fails if it raises or doesn't return a mapping. Each entry in `waits` allows one attempt,
    and `tasks` limits concurrency. Responses are materialized so that downstream steps don't repeat
    the calls, but a retried task does, so the function must be idempotent.
    """

    call: Callable[[str], Mapping[str, Any] | None]
    waits: Sequence[float] = RETRY_DELAYS
    tasks: int | None = None

    def fetch(self, requests: DataFrame) -> DataFrame:
        call, retry_delays = self.call, tuple(self.waits)

        def fetch_once(domain: str) -> str | None:
            try:
                data = call(domain)
                return (
                    json.dumps(dict(data), default=str)
                    if isinstance(data, Mapping)
                    else None
                )
            except Exception:
                return None

        def fetch_with_retries(domain: str) -> tuple[int, str | None]:
            for attempt, delay in enumerate(retry_delays, start=1):
                if (response := fetch_once(domain)) is not None:
                    return attempt, response
                time.sleep(delay)
            return len(retry_delays), None

        def fetch_batches(batches):
            for batch in batches:
                results = [
                    fetch_with_retries(domain) for domain in batch["company_domain"]
                ]
                yield batch.assign(
                    attempts=[attempts for attempts, _ in results],
                    json_text=[response for _, response in results],
                )

        num_partitions = (
            self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        )
        responses = (
            requests.select("company_domain")
            .repartition(num_partitions, "company_domain")
            .mapInPandas(
                fetch_batches, "company_domain string, attempts int, json_text string"
            )
        )
        return _parse_responses(materialize(responses)).select(
            "company_domain", "attempts", "answer"
        )


@dataclass(frozen=True)
class RecordedProvider:
    """Provider that replays each domain's recorded responses in `response_id` order, one per call.

    A call succeeds on status 200 with one complete JSON object, and fails if no responses remain.
    No real calls are made, so retries need no backoff and a single join resolves all domains.
    """

    responses: DataFrame
    tries: int = len(RETRY_DELAYS)

    def fetch(self, requests: DataFrame) -> DataFrame:
        if "earlier_calls" in requests.columns:
            max_earlier_calls = requests.agg(F.max("earlier_calls")).first()[0] or 0
        else:
            requests = requests.withColumn("earlier_calls", F.lit(0))
            max_earlier_calls = 0
        candidates = top_per_group(
            self.responses,
            ["company_domain"],
            ["response_id"],
            max_earlier_calls + self.tries,
        )
        responses_by_domain = (
            _parse_responses(candidates.where(F.col("http_status") == 200))
            .groupBy("company_domain")
            .agg(F.collect_list(F.struct("rank", "answer")).alias("replies"))
        )

        def get_attempt_number(response):
            return (response["rank"] - F.col("earlier_calls")).cast("int")

        successes = F.filter(
            "replies",
            lambda x: get_attempt_number(x).between(1, self.tries)
            & x["answer"].isNotNull(),
        )
        return (
            requests.join(responses_by_domain, "company_domain", "left")
            .withColumn("success", F.array_min(successes))
            .select(
                "company_domain",
                F.coalesce(
                    get_attempt_number(F.col("success")), F.lit(self.tries)
                ).alias("attempts"),
                "success.answer",
            )
        )


def _parse_responses(responses: DataFrame) -> DataFrame:
    parsed = responses.withColumn("parsed", parse_json_object("json_text"))
    return parsed.withColumn("answer", get_object_entries(F.col("parsed")))
