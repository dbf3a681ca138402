"""Lightweight supervised models with a holdout set that is excluded from training.

The data is read twice: once to deduplicate training rows into weighted samples, and once to predict.
Categorical values and list elements are encoded as tokens. Neither the vocabulary size nor the
number of classes is capped.
"""

from collections.abc import Iterable, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from smeltery.functions.sql import literal, named_columns, quote
from smeltery.functions.text import normalize_label
from smeltery.operators.frames import with_expressions
from smeltery.operators.joins import (
    broadcast_if_small,
    lookup,
    skewed_lookup,
    will_broadcast,
)
from smeltery.sources.workspace import Workspace, materialize

HOLDOUT_PERCENT = 20

_OUTLIER_SIGMAS = 3

# Hash slots per token, to keep collisions rare. The total is 2**n for some n in _SLOT_BITS.
_SLOTS_PER_TOKEN = 64
_SLOT_BITS = range(15, 23)

# Target matches per task. A match pairs a token in a set with a class it co-occurred with.
_MATCHES_PER_TASK = 1_000_000


def label_tokens(columns: Iterable[str]) -> str:
    """Return a SQL array with one normalized ``column=value`` token per categorical column."""
    tokens = (
        f"{literal(name + '=')} || {normalize_label(quote(name))}" for name in columns
    )
    return f"array({', '.join(tokens)})"


def _with_holdout(df: DataFrame, key: str, labelled: str) -> tuple[DataFrame, str]:
    """Return ``df`` with a ``held_out`` flag, and a SQL predicate that selects the training rows.

    The split depends only on the key's hash, so rows with the same key are in the same split.
    """
    is_holdout = f"pmod(xxhash64({quote(key)}), 100) < {HOLDOUT_PERCENT}"
    flagged_df = with_expressions(df, held_out=f"({labelled}) IS TRUE AND {is_holdout}")
    return flagged_df, f"({labelled}) AND NOT {is_holdout}"


def _with_tokens(df: DataFrame, tokens: str) -> DataFrame:
    # Rows without tokens get a sentinel: absence is a signal, and the vocabulary stays non-empty.
    tokenized_df = with_expressions(df, _tokens=tokens)
    sorted_tokens = (
        "IF(size(_tokens) > 0, sort_array(array_distinct(_tokens)), array(''))"
    )
    return with_expressions(tokenized_df, _tokens=sorted_tokens)


def _token_slots(training_df: DataFrame) -> int:
    tokens = training_df.selectExpr("explode(_tokens) AS token")
    num_slots = (
        _SLOTS_PER_TOKEN * tokens.selectExpr("approx_count_distinct(token)").first()[0]
    )
    return 1 << min(max(num_slots.bit_length(), _SLOT_BITS[0]), _SLOT_BITS[-1])


def _with_feature_vectors(
    df: DataFrame, numbers: Sequence[str], num_slots: int, workspace: Workspace
) -> DataFrame:
    """Materialize ``df`` with a sparse ``_features`` vector of numeric features and hashed tokens.

    ``VectorAssembler`` would add schema metadata for every slot, which is serialized with every
    task. Instead, the vector's fields are written as a struct and read back as a vector.
    """
    slot_index = f"{len(numbers)} + int(pmod(xxhash64(token), {num_slots}))"
    token_indices = (
        f"sort_array(array_distinct(transform(_tokens, token -> {slot_index})))"
    )
    vector_expr = f"""named_struct(
        'type', 0Y,
        'size', {len(numbers) + num_slots},
        'indices', concat(array({", ".join(map(str, range(len(numbers))))}), {token_indices}),
        'values', concat(array({", ".join(numbers)}), array_repeat(1D, size({token_indices})))
    )"""
    materialized = workspace.save(with_expressions(df, _features=vector_expr))
    schema = StructType([*df.schema, StructField("_features", VectorUDT())])
    return df.sparkSession.read.schema(schema).parquet(materialized.path)


def _clip(value: str, low: float, high: float) -> str:
    return f"least(greatest({value}, {literal(low)}), {literal(high)})"


def predict_with_ridge(
    df: DataFrame,
    *,
    key: str,
    labelled: str,
    target: str,
    numbers: Sequence[str],
    tokens: str,
) -> DataFrame:
    """Add ``held_out`` and a ridge regression ``prediction`` of ``target`` to every row.

    ``key`` is a column name. The other keyword arguments are SQL: ``labelled`` selects rows with a
    label, ``target`` is the label, ``numbers`` are non-null numeric features and ``tokens`` is a
    token array. To tolerate dirty data, features are winsorized, the model is refitted without
    extreme outliers, and predictions are clipped to the range of the training labels. Predictions
    are null only if there is no training data.
    """
    features = {
        f"_number_{index}": f"double({sql})" for index, sql in enumerate(numbers)
    }
    flagged_df, is_training = _with_holdout(df, key, labelled)
    features_df = with_expressions(_with_tokens(flagged_df, tokens), **features)
    training_df = with_expressions(
        features_df.filter(is_training), _target=f"double({target})"
    )
    grouped_samples = training_df.filter("abs(_target) < double('inf')").groupBy(
        "_tokens", *features, "_target"
    )
    output_columns = list(map(quote, flagged_df.columns))
    with Workspace(df.sparkSession, "training") as workspace:
        samples = workspace.save(grouped_samples.count())
        if not samples.counted:
            return flagged_df.selectExpr(*output_columns, "double(NULL) AS prediction")
        percentile_exprs = {
            name: f"percentile_approx({name}, array(0.001, 0.999))" for name in features
        }
        bound_columns = named_columns(
            **percentile_exprs, _target="array(min(_target), max(_target))"
        )
        bounds = samples.rows.agg(*bound_columns).first()
        clipped_exprs = [_clip(name, *bounds[name]) for name in features]
        num_slots = _token_slots(samples.rows)
        model = _fit_without_outliers(
            _with_feature_vectors(samples.rows, clipped_exprs, num_slots, workspace)
        )
    encoded_df = _with_feature_vectors(
        features_df, clipped_exprs, num_slots, Workspace(df.sparkSession, "features")
    )
    scored_df = model.transform(encoded_df)
    return scored_df.selectExpr(
        *output_columns, f"{_clip('prediction', *bounds['_target'])} AS prediction"
    )


def _fit_without_outliers(training_df: DataFrame) -> LinearRegressionModel:
    column_params = {
        "featuresCol": "_features",
        "labelCol": "_target",
        "weightCol": "count",
    }
    ridge = LinearRegression(
        **column_params, regParam=0.001, solver="l-bfgs", tol=1e-4, maxIter=30
    )
    initial_model = ridge.fit(training_df)
    tolerance = _OUTLIER_SIGMAS * initial_model.summary.rootMeanSquaredError
    inliers = initial_model.transform(training_df).filter(
        f"abs(prediction - _target) <= {literal(tolerance)}"
    )
    return ridge.fit(inliers.drop("prediction"))


def predict_with_naive_bayes(
    df: DataFrame, *, key: str, labelled: str, target: str, tokens: str
) -> DataFrame:
    """Add ``held_out``, a naive Bayes ``prediction`` of a string ``target``, and its ``confidence``.

    See :func:`predict_with_ridge` for the arguments. Rows with only out-of-vocabulary tokens get
    the most frequent class. The model is a table of counts, joined to each distinct token set.
    """
    flagged_df, is_training = _with_holdout(df, key, labelled)
    tokenized_df = _with_tokens(flagged_df, tokens)
    grouped_samples = tokenized_df.filter(is_training).groupBy(
        "_tokens", *named_columns(_target=target)
    )
    output_columns = list(map(quote, flagged_df.columns))
    with Workspace(df.sparkSession, "training") as workspace:
        samples = workspace.save(grouped_samples.count())
        if not samples.counted:
            return with_expressions(
                flagged_df, prediction="string(NULL)", confidence="double(NULL)"
            )
        predictions = materialize(
            _score_naive_bayes(samples.rows, tokenized_df, workspace), "classes"
        )
    return skewed_lookup(tokenized_df, predictions, "_tokens").select(
        *output_columns, "prediction", "confidence"
    )


def _score_naive_bayes(
    training_df: DataFrame, rows: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the most likely class and its probability for each distinct set of ``_tokens``.

    With Laplace smoothing, a class's log score is a baseline that depends only on the number of
    in-vocabulary tokens, plus a lift for each token seen with that class. Each set is therefore
    joined only to classes that share a token with it. All other classes are covered by one summary
    row per token count.
    """
    training_tokens = training_df.selectExpr(
        "explode(_tokens) AS token", "_target", "count"
    )
    lifts = training_tokens.groupBy("token", "_target").agg(
        *named_columns(lift="log1p(sum(count))")
    )
    lifts = workspace.save(lifts).rows
    vocabulary = lifts.groupBy("token").agg(*named_columns(classes="count(*)"))
    log_denominator = f"ln(sum(count * size(_tokens)) + {vocabulary.count()})"
    class_stats = training_df.groupBy("_target").agg(
        *named_columns(prior="ln(sum(count))", size=log_denominator)
    )

    input_tokens = (
        rows.select("_tokens").distinct().selectExpr("*", "explode(_tokens) AS token")
    )
    input_tokens = lookup(input_tokens, vocabulary, "token").groupBy("_tokens")
    token_sets = input_tokens.agg(
        *named_columns(known="count(classes)", matches="coalesce(sum(classes), 0)")
    )
    token_sets = workspace.save(
        with_expressions(token_sets, set_id="monotonically_increasing_id()")
    ).rows
    matches_by_length = dict(token_sets.groupBy("known").sum("matches").collect())
    lengths = ", ".join(f"{length}L" for length in matches_by_length)
    baselines = class_stats.selectExpr(
        "*", f"explode(array({lengths})) AS known"
    ).selectExpr("known", "_target", "prior - known * size AS baseline")
    argmax_expr = "min(struct(-baseline, _target, baseline))"
    best_baselines = baselines.groupBy("known").agg(*named_columns(leader=argmax_expr))
    summaries = lookup(baselines, best_baselines, "known").groupBy("known", "leader")
    summaries = summaries.agg(
        *named_columns(weight="sum(exp(baseline - leader.baseline))")
    )

    # Each candidate adds weight * exp(score) to the normalizing sum; no baseline is double-counted.
    baseline_candidates = lookup(token_sets, summaries, "known").selectExpr(
        "set_id", "leader._target", "leader.baseline AS score", "weight"
    )
    model_df = workspace.save(lookup(lifts, class_stats, "_target")).rows
    matched_candidates = _score_candidate_classes(
        token_sets,
        model_df,
        tasks=1 + sum(matches_by_length.values()) // _MATCHES_PER_TASK,
    )
    predictions = _select_best_candidates(
        _select_best_candidates(matched_candidates).unionByName(baseline_candidates)
    )
    return lookup(token_sets, predictions, "set_id").selectExpr(
        "_tokens", "_target AS prediction", "round(1 / weight, 12) AS confidence"
    )


def _score_candidate_classes(
    token_sets: DataFrame, model_df: DataFrame, tasks: int
) -> DataFrame:
    """Score each token set against every class that shares a token with it.

    Token sets are small but fan out into many matches, so partitioning by size on disk would give
    far too few tasks. If the model is broadcast, the matches are aggregated without a shuffle.
    """
    model_df = broadcast_if_small(model_df)
    input_tokens = token_sets.repartition(tasks, "set_id").selectExpr(
        "*", "explode(_tokens) AS token"
    )
    matches = skewed_lookup(input_tokens, model_df, "token", "inner").selectExpr(
        "set_id", "_target", "lift", "prior - known * size AS baseline"
    )
    if not will_broadcast(model_df):
        matches = matches.repartition(tasks, "set_id")
    return matches.groupBy("set_id", "_target").agg(
        *named_columns(score="max(baseline) + sum(lift)", weight="-expm1(-sum(lift))")
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Return each set's top candidate, with all candidates' total ``weight`` relative to its score."""
    score_gap = "max(score) OVER (PARTITION BY set_id) - score"
    with_gap_df = with_expressions(candidates, behind=score_gap)
    return with_gap_df.groupBy("set_id").agg(
        *named_columns(
            _target="min(struct(round(behind, 9), _target))._target",
            score="max(score)",
            weight="sum(weight * exp(-behind))",
        )
    )
