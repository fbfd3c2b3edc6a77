"""Model persistence. Models are saved by name as small Parquet tables that any later session can load."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripyard.models.linear import Formula, LinearModel, NumericSummary, TrainingSummary
from tripyard.session import create_local_df
from tripyard.sources.storage import Storage

# n_rows is the training row count for a category, and the null count for a numeric feature.
_SCHEMA = (
    "position bigint, role string, name string, category string, weight double, mean double, "
    "n_rows bigint, low double, high double, stddev double"
)


class ModelStore:
    """A directory of versioned models.

    Saving adds a version and loading reads the latest complete one, so readers never see a partial write, and a failed
    save leaves the previous version in use.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        self._storage = Storage(spark, root)

    def save(self, name: str, model: LinearModel) -> None:
        """Save ``model`` as the latest version of ``name``."""
        summary = model.training
        terms = [("label", model.formula.label, None, None, model.baseline)]
        for feature, slope in model.slopes.items():
            stats = summary and summary.numbers[feature]
            stat_values = (
                (stats.null_count, stats.low, stats.high, stats.stddev) if stats else ()
            )
            terms.append(
                ("numeric", feature, None, slope, model.means[feature], *stat_values)
            )
        for feature, effects in model.effects.items():
            for category, effect in effects.items():
                n_rows = summary and summary.category_rows[feature].get(category, 0)
                terms.append(("categorical", feature, category, effect, None, n_rows))
            if not effects:
                terms.append(("unseen", feature))
        terms_df = create_local_df(
            self._spark,
            ((position, *term) for position, term in enumerate(terms)),
            _SCHEMA,
        )
        terms_df.coalesce(1).write.parquet(
            self._folder(name, max(self._versions(name), default=0) + 1)
        )

    def load(self, name: str) -> LinearModel:
        """Load the latest complete version of ``name``."""
        committed = [
            version
            for version in self._versions(name)
            if self._is_complete(name, version)
        ]
        if not committed:
            raise FileNotFoundError(f"no model {name!r} in {self._root}")
        label, *terms = sorted(
            self._spark.read.schema(_SCHEMA)
            .parquet(self._folder(name, max(committed)))
            .collect()
        )
        slopes = {}
        stats = {}
        effects = {}
        category_counts = {}
        for term in terms:
            if term.role == "numeric":
                slopes[term.name] = term.weight
                stats[term.name] = NumericSummary(
                    term.low, term.high, term.mean, term.stddev, term.n_rows
                )
                continue
            feature_effects = effects.setdefault(term.name, {})
            counts = category_counts.setdefault(term.name, {})
            if term.role == "categorical":
                feature_effects[term.category] = term.weight
            if term.n_rows:
                counts[term.category] = term.n_rows
        summary = (
            TrainingSummary(stats, category_counts)
            if any(term.n_rows is not None for term in terms)
            else None
        )
        formula = Formula(label.name, tuple(slopes), tuple(effects))
        means = {n: s.mean for n, s in stats.items()}
        return LinearModel(formula, label.mean, slopes, means, effects, summary)

    def _versions(self, name: str) -> list[int]:
        return [
            int(path.rpartition("=")[2])
            for path in self._storage.glob(self._folder(name, "*"))
        ]

    def _is_complete(self, name: str, version: int) -> bool:
        return self._storage.exists(f"{self._folder(name, version)}/_SUCCESS")

    def _folder(self, name: str, version: int | str) -> str:
        return f"{self._root}/{name}/version={version}"
