"""Reply providers for findings, backed by a table of collected replies or a hosted LLM.

Both implement `ReplyProvider`, which takes findings joined with their events and returns at most
one `body` per `anomaly_id`.
"""

import json
import logging
import math
import os
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from threatloom.functions.briefs import build_brief
from threatloom.operators.joins import skew_aware_join
from threatloom.operators.replies import get_latest_per_finding
from threatloom.scratch import new_scratch_path, spool

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ReplyProvider = Callable[[DataFrame], DataFrame]

API_KEY_ENV_VAR = "THREATLOOM_API_KEY"

_REPLY_SCHEMA = "anomaly_id long, body string"


@dataclass(frozen=True)
class CollectedReplies:
    """Looks up the latest reply for each finding in a table of replies.

    Every call scans the table regardless of the number of findings, so jobs call it only once.
    """

    replies: DataFrame

    def __call__(self, findings: DataFrame) -> DataFrame:
        finding_ids = findings.select("anomaly_id")
        matched = skew_aware_join(
            self.replies, finding_ids, ["anomaly_id"], "reply_id", "left_semi"
        )
        return get_latest_per_finding(matched)


def make_llm_reply_provider(
    client: Callable[[str], str | None],
    requests_per_second: float = 2.0,
    connections: int = 4,
    max_attempts: int = 2,
    save_interval_seconds: float = 300,
) -> ReplyProvider:
    """Build a provider that sends each finding's brief to `client` from `connections` tasks.

    The rate limit is split evenly across the concurrent tasks and includes retries. A finding gets
    a null body if all attempts fail. Replies are saved in chunks of about `save_interval_seconds`,
    which bounds the work that a failed task has to repeat.
    """
    if requests_per_second <= 0 or connections < 1 or max_attempts < 1:
        raise ValueError(
            "the pace, the connections and the attempts must all be positive"
        )
    request_interval = connections / requests_per_second

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_request_at = time.monotonic()

        def send_with_retry(text: str) -> str | None:
            nonlocal next_request_at
            for _ in range(max_attempts):
                time.sleep(max(0.0, next_request_at - time.monotonic()))
                next_request_at = time.monotonic() + request_interval
                try:
                    return client(text)
                except Exception as error:
                    logging.getLogger(__name__).info(
                        "The analysis service failed: %r", error
                    )
            return None

        for batch in batches:
            bodies = pa.array(
                [send_with_retry(text) for text in batch["brief"].to_pylist()],
                pa.string(),
            )
            yield pa.record_batch({"anomaly_id": batch["anomaly_id"], "body": bodies})

    def fetch_replies(findings: DataFrame) -> DataFrame:
        spark = findings.sparkSession
        briefs = spool(findings.select("anomaly_id", build_brief().alias("brief")))
        num_chunks = (
            math.ceil(
                briefs.count() / max(requests_per_second * save_interval_seconds, 1)
            )
            or 1
        )
        briefs = briefs.withColumn(
            "step", pmod(xxhash64("anomaly_id"), lit(num_chunks))
        )
        if num_chunks > 1:
            briefs = spool(briefs.orderBy("step"))
        output_dir = new_scratch_path(spark, "answers")
        for chunk_id in range(num_chunks):
            chunk = briefs.filter(col("step") == chunk_id).repartition(
                connections, "anomaly_id"
            )
            chunk.mapInArrow(process_partition, _REPLY_SCHEMA).write.mode(
                "append"
            ).parquet(output_dir)
        return spark.read.schema(_REPLY_SCHEMA).parquet(output_dir)

    return fetch_replies


@dataclass(frozen=True)
class ChatClient:
    """Client for the chat-completions API, which most LLM hosts support.

    The API key is read from `THREATLOOM_API_KEY` on the executors, so it never enters a query plan.
    """

    url: str
    model: str
    timeout_seconds: float = 60.0

    def __call__(self, text: str) -> str | None:
        payload = {"model": self.model, "messages": [{"role": "user", "content": text}]}
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            content = json.load(response)["choices"][0]["message"]["content"]
        return content if isinstance(content, str) else None
