"""Hierarchical language identification: predict the family, then the language within it.

Families are classified by one-vs-rest linear SVMs. Within the predicted family, one-vs-one SVMs
vote on the language. Each classifier is trained in a separate Spark task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.llm.frames import with_struct_fields
from careatlas.llm.kernels.svm import NUM_FEATURES, LanguageModel, train_machine
from careatlas.llm.tasks import sliced_udf
from careatlas.llm.word_lists import LANGUAGE_FAMILIES
from careatlas.operators.frames import create_small_dataframe

EXAMPLES_PER_LANGUAGE = 1000
MAX_LANGUAGES = 500
MIN_SCORE = 0.5

# Oversample by this factor because the distinct text counts are approximate.
_OVERSAMPLING_FACTOR = 1.25


def train_language_model(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``examples_per_language`` texts per language.

    Sampling takes the distinct texts with the smallest hashes, so it is independent of ids, row
    order and duplicates. Rows with a null label or no letters are ignored; if no rows remain, the
    model is empty. A label not listed in ``families`` is treated as its own family.
    """
    spark = docs.sparkSession
    labeled = (
        docs.select("lang", "text", (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw"))
        .where(F.col("lang").isNotNull())
        .where(F.col("text").rlike(r"\p{L}"))
    )
    counts_df = labeled.groupBy("lang").agg(F.approx_count_distinct("draw"))
    counts = dict(counts_df.orderBy("lang").take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    family_groups = _group_by_family(counts, families)
    classifiers = LanguageModel.machines(family_groups)
    weights = np.zeros((NUM_FEATURES, len(classifiers)), np.float32)
    if len(counts) < 2:
        return LanguageModel(family_groups, weights)

    fractions = [
        (lang, _OVERSAMPLING_FACTOR * examples_per_language / count)
        for lang, count in counts.items()
    ]
    assignments = [
        # Balance the classes: the one with more languages gets fewer examples per language.
        (
            lang,
            classifier_id,
            sign,
            math.ceil(examples_per_language * min(1, len(other_langs) / len(langs))),
        )
        for classifier_id, classes in enumerate(classifiers)
        for sign, (langs, other_langs) in ((1, classes), (-1, classes[::-1]))
        for lang in langs
    ]
    fractions = create_small_dataframe(spark, fractions, "lang STRING, share DOUBLE")
    assignments = create_small_dataframe(
        spark, assignments, "lang STRING, machine INT, sign INT, quota INT"
    )
    trained = (
        labeled.join(F.broadcast(fractions), "lang")
        .where("draw <= share")
        .distinct()
        .withColumn(
            "number", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .join(F.broadcast(assignments), "lang")
        .where("number <= quota")
        .select("machine", "sign", "text")
        .repartitionById(len(classifiers), "machine")
        .groupBy("machine")
        .applyInArrow(train_machine, "machine INT, weights ARRAY<FLOAT>")
        .toArrow()
    )
    fitted_weights = np.asarray(pc.list_flatten(trained["weights"])).reshape(
        -1, NUM_FEATURES
    )
    weights[:, trained["machine"].to_numpy()] = fitted_weights.T
    return LanguageModel(family_groups, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full ``text``.

    The score is the family probability times the language's probability in its closest pairwise
    comparison. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    the model is empty. Ties go to the label that sorts first. Duplicate rows are preserved.
    """
    return with_struct_fields(
        docs, _predict_language(docs, model), lang_pred="language", score="score"
    )


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows whose language is identified with a score of at least ``min_score``.

    Texts without letters are always dropped. An empty model keeps all other rows.
    """
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(
        _predict_language(docs, model)["score"] >= max(min_score, math.ulp(0))
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return sliced_udf(
        docs.sparkSession, lambda: model, "language STRING, score DOUBLE"
    )("text")


def _group_by_family(
    labels: Iterable[str], families: Mapping[str, Sequence[str]]
) -> tuple[tuple[str, ...], ...]:
    family_by_lang = {
        lang: (family,) for family, langs in families.items() for lang in langs
    }
    groups: dict[object, list[str]] = {}
    for label in sorted(labels):
        groups.setdefault(family_by_lang.get(label, label), []).append(label)
    return tuple(map(tuple, groups.values()))
