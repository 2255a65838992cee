"""Language identification with a recurrent network whose per-byte predictions are averaged over each document.

The network is trained on a bounded sample of labelled documents. Inference covers the full text, split into consecutive
windows. About a thousand windows are batched together across documents, so the cost per byte does not depend on the
length of the text.
"""

import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, struct

from sectorflow.functions.expressions import named_exprs
from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import get_data_and_offsets, concat_ranges
from sectorflow.llm.gru import PAD, ByteTagger, train
from sectorflow.operators.groups import GroupLookup, first_rows

register_pickle_by_value(__name__)

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
WINDOW_BYTES = 128
WINDOW_BATCH_SIZE = 1024
_HAS_LETTER_SQL = r"text RLIKE r'\p{L}'"


def _iter_byte_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of padded byte windows covering the texts, with the index of each window's source text."""
    data, offsets = get_data_and_offsets(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    for batch_start in range(0, len(text_indices), WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + WINDOW_BATCH_SIZE)
        positions = starts[batch] + np.arange(WINDOW_BYTES)[:, None]
        yield np.where(
            positions < offsets[text_indices[batch] + 1],
            data.take(positions, mode="clip"),
            np.intp(PAD),
        ), text_indices[batch]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels in class order. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteTagger | None = None

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probability for each text and language, or all zeros for an empty text."""
        totals = np.zeros((len(texts), len(self.languages)))
        for windows, text_indices in _iter_byte_windows(texts):
            np.add.at(
                totals, text_indices, self.network.probabilities(windows).sum(axis=0).T
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)


def fit_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 4000,
    sample_chars: int = 512,
    hidden_size: int = 12,
    steps: int = 160,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows that have no label or contain no letters.

    Training uses at most ``sample_rows`` documents, balanced across languages, and an excerpt of at most
    ``sample_chars`` characters from each. Both are selected by text hash, so the sample does not depend on partitioning
    or ids.
    """
    hashed = labelled_docs.filter("lang IS NOT NULL").select(
        "lang", "text", *named_exprs(draw=f"xxhash64(text, {seed}) >>> 1")
    )
    lang_counts = GroupLookup(
        hashed.groupBy("lang").agg(*named_exprs(docs="count(1)")), ["lang"]
    )
    # Downsample to about twice each language's quota before the shuffle.
    candidates = lang_counts.join_to(hashed, "draw").filter(
        f"draw / {2**63}D * docs * {lang_counts.frame.count()} <= {2 * sample_rows}"
    )
    excerpt_sql = f"substring(text, int(1 + draw % greatest(length(text) - {sample_chars}, 1)), {sample_chars})"
    examples = (
        candidates.filter(_HAS_LETTER_SQL)
        .select("lang", "draw", *named_exprs(text=excerpt_sql))
        .distinct()
    )
    interleaved = (
        first_rows(examples, ["lang"], "draw", sample_rows)
        .orderBy("place", "lang")
        .limit(sample_rows)
    )
    sample = interleaved.select("lang", "text").toArrow()
    if not len(sample):
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_indices = zip(*_iter_byte_windows(sample["text"].combine_chunks()))
    return LanguageModel(
        tuple(languages),
        train(
            np.hstack(windows),
            labels[np.hstack(text_indices)],
            hidden_size,
            steps,
            seed,
        ),
    )


def _predict_language(model: LanguageModel) -> Column:
    """Return a struct column of ``lang_pred`` and ``score``, computed from the ``text`` column."""
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        # Prepend a zero column so that argmax selects UNDETERMINED when all probabilities are 0.
        probabilities = np.pad(model.shares(texts), ((0, 0), (1, 0)))
        labels = pa.array([UNDETERMINED, *model.languages]).take(
            probabilities.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(probabilities.max(axis=1))], ["lang_pred", "score"]
        )

    return predict(expr(f"if({_HAS_LETTER_SQL}, text, '')"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to each row, replacing existing columns with those names.

    Only ``text`` is read. If it is null or contains no letters, or the model is untrained, the result is ``und`` with
    a score of 0. Ties are broken alphabetically. Empty input produces empty output.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter to rows predicted as one of ``languages`` (default: any trained one) with at least ``min_score``.

    Rows are returned unchanged. An untrained model cannot filter by language: it logs a warning and keeps every row
    that contains a letter, or raises ``ValueError`` if ``languages`` is given.
    """
    if not model.languages:
        if languages is not None:
            raise ValueError(
                "no language can be chosen, because the model had no labelled text to learn from"
            )
        logger.warning(
            "there was no labelled text to learn languages from, so only texts without a letter are dropped"
        )
        return docs.filter(_HAS_LETTER_SQL)
    prediction = _predict_language(model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )
