"""Translation through a remote service or a large model, where requests are expensive and may fail."""

from __future__ import annotations

import json
import textwrap
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import BinaryType

from postpulse.functions.text import digest
from postpulse.models.translate import ENGLISH, UNKNOWN_LANGUAGE, with_translations
from postpulse.operators.joins import prefilter_by_keys, estimate_num_partitions
from postpulse.schemas import extend_schema, build_schema
from postpulse.sources.scratch import Scratch
from postpulse.sources.tables import Warehouse

# Takes texts and their language (None if unknown) and returns one English translation per text.
# Raises `RequestRejectedError` for permanently invalid input. Any other error is retryable.
Service = Callable[[list[str], str | None], Sequence[str]]

_TRANSLATION_SCHEMA = extend_schema(
    build_schema(text_key=BinaryType()), "lang", "text", "text_en", "error"
)


class RequestRejectedError(Exception):
    """Non-retryable error raised when the service rejects at least one text in a request."""

    # Tasks check this flag instead of the type: the class serialized with them is a copy of the one a service imports.
    permanent = True


@dataclass(frozen=True)
class HttpService:
    """Client for a JSON endpoint that accepts `{q, source, target}` and returns `{translatedText}`."""

    url: str
    headers: dict[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, texts: list[str], lang: str | None) -> Sequence[str]:
        body = json.dumps(
            {"q": texts, "source": lang or "auto", "target": ENGLISH}
        ).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json", **self.headers}
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["translatedText"]
        except urllib.error.HTTPError as error:
            if error.code in (400, 413, 422):
                raise RequestRejectedError(
                    f"HTTP {error.code}: {error.reason}"
                ) from error
            raise


@dataclass(frozen=True)
class RequestPolicy:
    """Batching and retry settings. Each task has one request in flight; `concurrency` limits the task count."""

    concurrency: int | None = None
    texts_per_request: int = 100
    max_characters: int = 5_000
    attempts: int = 5
    backoff_seconds: float = 1.0

    def segments(self, text: str) -> list[str]:
        """Split `text` into segments of at most `max_characters`, on whitespace where possible."""
        if len(text) <= self.max_characters:
            return [text]
        return textwrap.wrap(
            text,
            self.max_characters,
            expand_tabs=False,
            replace_whitespace=False,
            break_on_hyphens=False,
        )

    def translate(
        self, service: Service, texts: list[str], lang: str | None
    ) -> list[str | Exception]:
        """Return a translation or rejection error per text, bisecting rejected requests to isolate invalid texts."""
        result = self._request(service, texts, lang)
        if not isinstance(result, Exception):
            return result
        if len(texts) == 1:
            return [result]
        middle = len(texts) // 2
        return self.translate(service, texts[:middle], lang) + self.translate(
            service, texts[middle:], lang
        )

    def _request(
        self, service: Service, texts: list[str], lang: str | None
    ) -> list[str] | Exception:
        for attempt in count(1):
            try:
                return [
                    translation
                    for translation, _ in zip(service(texts, lang), texts, strict=True)
                ]
            except Exception as error:
                if getattr(error, "permanent", False):
                    return error
                if attempt >= self.attempts:
                    raise
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))


def needs_translation() -> Column:
    """Return a predicate for posts that have non-blank text and are not tagged as English."""
    return (
        col("text").isNotNull()
        & col("text").rlike(r"\S")
        & ~col("lang").eqNullSafe(ENGLISH)
    )


class ServiceTranslator:
    """Translator that sends each distinct text to the service only once across runs.

    Results are cached in `silver.translations`, so reposts, replays and restarts need no extra
    requests. A rejected text is quarantined there with its error and a null `text_en`. An outage
    that exhausts the retries fails the job rather than quarantining every text.
    """

    row_wise = False

    def __init__(
        self,
        connect: Callable[[], Service],
        warehouse: Warehouse,
        policy: RequestPolicy = RequestPolicy(),
    ):
        self._connect = connect
        self._policy = policy
        self._answers = warehouse.table("silver.translations", _TRANSLATION_SCHEMA)

    def __call__(self, posts: DataFrame) -> DataFrame:
        should_translate = needs_translation()
        texts = (
            posts.where(should_translate)
            .select("lang", "text")
            .distinct()
            .withColumn("text_key", digest("lang", "text"))
        )
        with Scratch(posts.sparkSession) as scratch:
            texts = scratch.save(texts)
            keys = texts.select("text_key")
            cached_keys = prefilter_by_keys(
                self._answers.snapshot().select("text_key"), keys
            )
            self._answers.append(
                self._ask(texts.join(cached_keys, "text_key", "left_anti"))
            )
            translations = prefilter_by_keys(
                self._answers.snapshot().select(
                    "text_key", col("text_en").alias("_english")
                ),
                keys,
            )
        text_en = when(should_translate, col("_english")).otherwise(col("text"))
        return (
            with_translations(posts, translations)
            .withColumn("text_en", text_en)
            .drop("_english")
        )

    def rejected(self) -> DataFrame:
        """Return `lang, text, error` for the quarantined texts."""
        return (
            self._answers.read().dropna(subset="error").select("lang", "text", "error")
        )

    def _ask(self, texts: DataFrame) -> DataFrame:
        connect, policy = self._connect, self._policy

        def translate_partition(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            service = None
            for batch in batches:
                service = service or connect()
                for lang, rows in batch.groupby("lang", dropna=False):
                    source_lang = (
                        None if pd.isna(lang) or lang == UNKNOWN_LANGUAGE else lang
                    )
                    translations, errors = zip(
                        *_translate_texts(
                            service, policy, rows["text"].tolist(), source_lang
                        )
                    )
                    yield rows.assign(text_en=translations, error=errors)

        num_partitions = policy.concurrency or estimate_num_partitions(texts)
        return (
            texts.repartition(num_partitions, "text_key")
            .sortWithinPartitions("lang")
            .mapInPandas(translate_partition, _TRANSLATION_SCHEMA)
        )


def _translate_texts(
    service: Service, policy: RequestPolicy, texts: list[str], lang: str | None
) -> Iterator[tuple[str | None, str | None]]:
    """Yield `(translation, error)` for each text, reassembling the translation from its segments."""
    segments_per_text = [policy.segments(text) for text in texts]
    all_segments = [segment for segments in segments_per_text for segment in segments]
    batches = map(list, batched(all_segments, policy.texts_per_request))
    results = (
        result for batch in batches for result in policy.translate(service, batch, lang)
    )
    for segments in segments_per_text:
        segment_results = [next(results) for _ in segments]
        error = next(
            (result for result in segment_results if isinstance(result, Exception)),
            None,
        )
        yield (None, repr(error)) if error else (" ".join(segment_results), None)
