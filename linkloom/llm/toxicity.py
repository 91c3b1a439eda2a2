"""Toxicity scoring by comparing a text's likelihood under toxic and ordinary Kneser-Ney language models.

The models use byte-level n-grams within words, so they generalise to unseen inflections of an insult in any script.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asinh,
    bit_or,
    broadcast,
    col,
    concat,
    conv,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.llm.batches import (
    chunk_ranges,
    chunks,
    lengths,
    limit_arrow_batch_size,
    group_member_indices,
    pieces,
    group_offsets,
    apply_text_kernel,
    hash_words,
)
from linkloom.llm.kneser_ney import MAX_ORDER, ClassModels, NgramTable, word_ngrams
from linkloom.llm.rows import (
    content_hash,
    prefix_input_columns,
    text_or_empty,
    restore_input_columns,
)
from linkloom.llm.sharded_models import (
    REQUESTS_SCHEMA,
    ShardedModels,
    class_models,
    build_shard_requests,
)
from linkloom.llm.training import Calibration, join_labelled_texts
from linkloom.operators.joins import skew_join, prefiltered_join
from linkloom.storage.outputs import write_table
from linkloom.storage.scratch import materialize, create_scratch_folder, scratch_scope

_CLASSES = ("ordinary", "toxic")
_RESULT_SCHEMA = "ordinary_log_likelihood double, toxic_log_likelihood double, evidence double, score double"
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)
# Each distinct word is scored once per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 2**21
# Typical log-likelihood difference between the two models on a non-toxic word, in nats.
_NOISE_PER_WORD = 0.3
_DEFAULT_CALIBRATION = Calibration(slope=4.0, intercept=-3.5)
# Fractional counts are summed as fixed-point integers so that the model does not depend on row order.
_COUNT_SCALE = 1024
# The most frequent words are short. Salt them by predecessor hash to avoid skew when counting their predecessors.
_SHORT_WORD_BYTES, _PARTS = 4, 16


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters. ``order`` is the maximum n-gram length; ``discount`` is subtracted from each shared count.

    Even in toxic texts only a few percent of words are toxic, so noise from the rest would mask the signal. Each
    class's n-gram count is therefore reduced by ``class_discount`` plus the class margin times the count expected
    at the other class's rate. The ordinary margin is large because a small toxic sample may miss entire topics.
    """

    order: int = 6
    discount: float = 0.75
    class_discount: float = 3.0
    ordinary_margin: float = 500.0
    toxic_margin: float = 3.0

    def __post_init__(self):
        if not (1 <= self.order <= MAX_ORDER and 0 < self.discount < 1):
            raise ValueError(
                f"the order must be 1 to {MAX_ORDER}, and the discount between 0 and 1"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and the calibration curve that maps their log-likelihood difference to a probability.

    ``score_toxicity`` accepts any model. An unsharded model can also be called directly on a list of UTF-8 texts.
    """

    classes: ClassModels | ShardedModels
    calibration: Calibration = _DEFAULT_CALIBRATION

    def __call__(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        segments_by_text = [list(pieces(text)) for text in texts]
        segments = list(chain.from_iterable(segments_by_text))
        totals = np.vstack(
            [
                self._totals(segments[row_slice])
                for row_slice in chunk_ranges(lengths(segments), _CHUNK_BYTES)
            ]
        )
        word_counts, *log_likelihoods = np.add.reduceat(
            totals, group_offsets(lengths(segments_by_text))
        ).T
        ordinary, toxic = log_likelihoods / np.maximum(word_counts, 1)
        evidence = np.arcsinh(
            (toxic - ordinary) * np.sqrt(word_counts) / _NOISE_PER_WORD
        )
        return {
            "ordinary_log_likelihood": ordinary,
            "toxic_log_likelihood": toxic,
            "evidence": evidence,
            "score": np.where(word_counts > 0, self.calibration(evidence), 0.0),
        }

    def _totals(self, texts: list[bytes]) -> np.ndarray:
        """Return one row per text with its word count and total log-likelihood under each class."""
        words = [_tokenise(text) for text in texts]
        word_counts = lengths(words)
        encoded = _dictionary_encode(words)
        log_probs = self.classes.word_logs(encoded.dictionary.to_pylist())[
            encoded.indices.to_numpy()
        ]
        text_indices, _ = group_member_indices(word_counts)
        return np.column_stack(
            [
                word_counts,
                *(
                    np.bincount(text_indices, column, len(texts))
                    for column in log_probs.T
                ),
            ]
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
    max_ngrams: int = 500_000,
) -> ToxicityModel:
    """Fit the models on all documents with a ``(doc_id, label)`` row, where 1 means toxic. Duplicates count once.

    N-grams are counted and discounted in Spark. Models with up to ``max_ngrams`` n-grams are sent to every executor.
    Larger models stay in a scratch table and are applied in shards, producing the same scores. Calibration uses trial
    models trained with the calibration texts held out. Without toxic examples, all scores are close to 0.
    """
    limit_arrow_batch_size(documents.sparkSession)
    build_models = partial(
        class_models,
        order=smoothing.order,
        discount=smoothing.discount,
        max_ngrams=max_ngrams,
    )
    scratch_folder = create_scratch_folder(documents.sparkSession)
    with scratch_scope():
        labelled_df = join_labelled_texts(documents, labels)
        words_df = materialize(_continuation_counts(labelled_df))
        counts_df = materialize(_ngram_counts(words_df, smoothing.order))
        class_specific_df = materialize(
            _ngram_counts(
                _class_specific_counts(words_df, counts_df, smoothing), smoothing.order
            )
        )
        trial_model = ToxicityModel(
            build_models(
                materialize(
                    _build_model_counts(counts_df, class_specific_df, trial=True)
                )
            )
        )
        scored_df = score_toxicity(
            labelled_df.filter("calibrates"), trial_model
        ).select("key", "evidence", "label")
        calibration = _DEFAULT_CALIBRATION.fitted_to_rows(
            scored_df.dropDuplicates(["key"]), greatest("evidence", lit(0.0))
        )
        final_counts_df = write_table(
            _build_model_counts(counts_df, class_specific_df, trial=False),
            scratch_folder / "counts",
        )
    return ToxicityModel(build_models(final_counts_df), calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each full text's mean log-likelihood per word under both models, and its toxicity probability as ``score``.

    The score is derived from ``evidence``, the log-likelihood difference in standard errors on an arcsinh scale.
    Case and ASCII punctuation are ignored. All outputs are 0 for null texts and texts without words.
    """
    if isinstance(model.classes, ShardedModels):
        return _score_in_shards(documents, model.classes, model.calibration)
    return apply_text_kernel(documents, model, _RESULT_SCHEMA, _CHUNK_BYTES)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below the threshold, with all columns unchanged."""
    scored_df = score_toxicity(prefix_input_columns(documents, text=col("text")), model)
    return restore_input_columns(scored_df.filter(col("score") < threshold))


def _tokenise(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def _dictionary_encode(words: list[list[bytes]]) -> pa.DictionaryArray:
    return pa.array(
        list(chain.from_iterable(words)), pa.large_binary()
    ).dictionary_encode()


def _score_in_shards(
    documents: DataFrame, models: ShardedModels, calibration: Calibration
) -> DataFrame:
    """Score frequent n-grams map-side and shuffle only the rare n-grams to their model shards."""
    kernel = partial(
        _score_frequent_ngrams,
        frequent=models.frequent,
        order=models.shards.order,
        shards=models.shards.number,
    )
    keyed_df = documents.select("text", content_hash(text_or_empty()).alias("key"))
    partial_scores_df = apply_text_kernel(
        keyed_df,
        kernel,
        f"n_words long, sums array<double>, rare {REQUESTS_SCHEMA}",
        _CHUNK_BYTES,
    )
    partial_scores_df = materialize(
        partial_scores_df.drop("text").withColumn("id", monotonically_increasing_id())
    )

    rare_scores_df = models.shards.sums(partial_scores_df.select("id", inline("rare")))
    text_scores_df = (
        partial_scores_df.drop("rare")
        .join(rare_scores_df, "id", "left")
        .dropDuplicates(["key"])
    )

    ordinary, toxic = (
        (col("sums")[index] + zeroifnull(col("logs")[index]))
        / greatest("n_words", lit(1))
        for index in range(len(_CLASSES))
    )
    evidence = asinh((toxic - ordinary) * sqrt("n_words") / _NOISE_PER_WORD)
    result_columns = {
        "ordinary_log_likelihood": ordinary,
        "toxic_log_likelihood": toxic,
        "evidence": evidence,
        "score": when(col("n_words") > 0, calibration.of_column(evidence)).otherwise(
            0.0
        ),
    }
    return restore_input_columns(
        skew_join(
            prefix_input_columns(documents, key=content_hash(text_or_empty())),
            text_scores_df,
            "key",
            "left",
        ),
        result_columns,
    )


def _score_frequent_ngrams(
    texts: list[bytes], frequent: NgramTable, order: int, shards: int
) -> dict[str, Sequence]:
    """Return each text's word count, per-class log-likelihood of frequent n-grams, and shard requests for the rest."""
    segments_by_text = [list(pieces(text)) for text in texts]
    segments = list(chain.from_iterable(segments_by_text))
    totals = []
    rare_ngrams = []
    for row_slice in chunk_ranges(lengths(segments), _CHUNK_BYTES):
        words = [_tokenise(segment) for segment in segments[row_slice]]
        word_counts = lengths(words)
        encoded = _dictionary_encode(words)
        vocabulary, word_ids = (
            encoded.dictionary.to_pylist(),
            encoded.indices.to_numpy(),
        )
        ngrams = word_ngrams(vocabulary, order)
        distinct_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        log_probs = frequent.get(distinct_ngrams, np.nan)[inverse]
        is_rare = np.isnan(log_probs[:, 0])
        word_totals = np.add.reduceat(
            np.column_stack([is_rare, np.nan_to_num(log_probs)]),
            group_offsets(lengths(vocabulary) + 1),
        )
        n_rare, (segment_indices, _) = word_totals[:, 0].astype(
            np.int64
        ), group_member_indices(word_counts)
        segment_sums = (
            np.bincount(segment_indices, column, len(words))
            for column in word_totals[word_ids].T
        )
        totals.append(np.column_stack([word_counts, *segment_sums]))
        token_indices, positions = group_member_indices(n_rare[word_ids])
        rare_ngrams.append(
            ngrams[is_rare][group_offsets(n_rare)[word_ids[token_indices]] + positions]
        )
    totals = np.add.reduceat(
        np.vstack(totals), group_offsets(lengths(segments_by_text))
    )
    n_words, n_rare = totals[:, :2].astype(np.int64).T
    return {
        "n_words": n_words,
        "sums": totals[:, 2:].tolist(),
        "rare": build_shard_requests(np.concatenate(rare_ngrams), n_rare, shards),
    }


def _continuation_counts(texts: DataFrame) -> DataFrame:
    """Count each word's distinct predecessors per class, returning ``(word, trial, ordinary, toxic)``.

    Boilerplate and near-duplicates therefore count once, however often they were labelled. Rows where ``trial``
    is true exclude the calibration texts.
    """
    predecessors_df = texts.mapInArrow(
        _extract_predecessors,
        "word binary, part tinyint, previous array<int>, seen_in array<tinyint>",
    )
    bigrams_df = predecessors_df.repartition("word", "part").select(
        "word", "part", inline(arrays_zip("previous", "seen_in"))
    )
    distinct_bigrams_df = bigrams_df.groupBy("word", "part", "previous").agg(
        bit_or("seen_in").alias("seen_in")
    )

    def count_by_class(trial: bool, *masks: int) -> Column:
        counts = (
            count_if(col("seen_in").bitwiseAND(mask) != 0).alias(name)
            for name, mask in zip(_CLASSES, masks)
        )
        return struct(lit(trial).alias("trial"), *counts)

    trial_and_final_counts = array(
        count_by_class(True, 0b0001, 0b0010), count_by_class(False, 0b0101, 0b1010)
    )
    words_df = (
        distinct_bigrams_df.groupBy("word")
        .agg(trial_and_final_counts.alias("both"))
        .select("word", inline("both"))
    )
    return words_df.filter(col("ordinary") + col("toxic") > 0)


def _extract_predecessors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word in a chunk with its predecessors' hashes, each flagged by its text's label and calibration split."""
    for batch in batches:
        flags = 1 << (
            batch["label"].to_numpy()
            + 2 * batch["calibrates"].to_numpy(zero_copy_only=False)
        )
        for row_slice in chunks(batch["text"], 2 * _CHUNK_BYTES):
            words = [_tokenise(text) for text in batch["text"][row_slice].to_pylist()]
            (text_indices, positions), encoded = group_member_indices(
                lengths(words)
            ), _dictionary_encode(words)
            vocabulary = encoded.dictionary.to_pylist()
            word_ids = encoded.indices.to_numpy().astype(np.int64)
            previous_hashes = np.where(
                positions > 0,
                np.roll(hash_words([vocabulary]).astype(np.int32)[word_ids], 1),
                0,
            )
            salted_keys = word_ids * _PARTS + np.where(
                lengths(vocabulary)[word_ids] <= _SHORT_WORD_BYTES,
                previous_hashes % _PARTS,
                0,
            )
            entries = (
                previous_hashes.astype(np.int64) << 8 | flags[row_slice][text_indices]
            )
            sort_order = np.lexsort([entries, salted_keys])
            is_first_occurrence = (
                np.diff(salted_keys[sort_order], prepend=-1) != 0
            ) | (np.diff(entries[sort_order], prepend=0) != 0)
            entries = entries[sort_order[is_first_occurrence]]
            salted_keys, starts = np.unique(
                salted_keys[sort_order[is_first_occurrence]], return_index=True
            )
            to_list_array = partial(
                pa.ListArray.from_arrays, np.append(starts, len(entries))
            )
            yield pa.record_batch(
                {
                    "word": encoded.dictionary.take(salted_keys // _PARTS).cast(
                        pa.binary()
                    ),
                    "part": (salted_keys % _PARTS).astype(np.int8),
                    "previous": to_list_array((entries >> 8).astype(np.int32)),
                    "seen_in": to_list_array(entries.astype(np.int8)),
                }
            )


def _explode_ngrams(words_df: DataFrame, order: int) -> DataFrame:
    """Explode each word into one row per byte n-gram, packed as in ``kneser_ney.word_ngrams``."""
    padded_df = words_df.withColumn(
        "padded", concat(lit(b" " * (order - 1)), "word", lit(b" "))
    )
    positions_df = padded_df.withColumn(
        "place", explode(sequence(lit(1), length("word") + 1))
    )
    return positions_df.withColumn(
        "gram",
        conv(F.hex(substring("padded", col("place"), order)), 16, 10).cast("long"),
    )


def _ngram_counts(words_df: DataFrame, order: int) -> DataFrame:
    return (
        _explode_ngrams(words_df, order)
        .groupBy("trial", "gram")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
    )


def _class_specific_counts(
    words_df: DataFrame, counts_df: DataFrame, smoothing: SmoothingConfig
) -> DataFrame:
    """Return each word's counts after class discounting, scaled by ``_COUNT_SCALE``.

    A word retains the same fraction of its count as its most discriminative n-gram. All of its n-grams then share
    that fraction, preserving evidence that accumulates over several characters. The word's count in the other class,
    up to ``class_discount``, is also deducted, so a non-toxic word is not flagged for sharing a prefix with an insult.
    """
    class_totals_df = counts_df.groupBy("trial").agg(
        *((F.sum(name) + 1).alias(f"all_{name}") for name in _CLASSES)
    )

    def retained_fraction(name: str, other: str, margin: float) -> Column:
        expected_count = (col(other) + 1) / col(f"all_{other}") * col(f"all_{name}")
        fraction = 1 - try_divide(
            smoothing.class_discount + margin * expected_count, name
        )
        return floor(greatest(fraction, lit(0.0)) * _COUNT_SCALE).alias(f"{name}_part")

    fractions_df = counts_df.join(broadcast(class_totals_df), "trial").select(
        "trial",
        "gram",
        retained_fraction("ordinary", "toxic", smoothing.ordinary_margin),
        retained_fraction("toxic", "ordinary", smoothing.toxic_margin),
    )
    discriminative_df = materialize(
        fractions_df.filter(col("ordinary_part") + col("toxic_part") > 0)
    )
    words_df = words_df.withColumn("word_id", xxhash64("word"))
    matches_df = prefiltered_join(
        _explode_ngrams(words_df, smoothing.order), discriminative_df, ["trial", "gram"]
    )
    max_fractions_df = matches_df.groupBy("trial", "word_id").agg(
        *(F.max(f"{name}_part").alias(f"{name}_part") for name in _CLASSES)
    )

    def discounted_count(name: str, other: str) -> Column:
        excess_count = greatest(
            col(name) - least(other, lit(smoothing.class_discount)), lit(0)
        )
        return least(
            col(name) * col(f"{name}_part"), floor(excess_count * _COUNT_SCALE)
        ).alias(name)

    return words_df.join(max_fractions_df, ["trial", "word_id"]).select(
        "word",
        "trial",
        discounted_count(*_CLASSES),
        discounted_count(*reversed(_CLASSES)),
    )


def _build_model_counts(
    counts_df: DataFrame, class_specific_df: DataFrame, trial: bool
) -> DataFrame:
    """Combine raw and class-specific n-gram counts into the ``(gram, counts)`` rows that ``class_models`` expects."""
    rescaled_df = class_specific_df.select(
        "trial",
        "gram",
        *((col(name) / _COUNT_SCALE).alias(f"own_{name}") for name in _CLASSES),
    )
    joined_df = counts_df.filter(col("trial") == trial).join(
        rescaled_df, ["trial", "gram"], "left"
    )
    return joined_df.select(
        "gram",
        array(*_CLASSES, *(zeroifnull(f"own_{name}") for name in _CLASSES)).alias(
            "counts"
        ),
    )
