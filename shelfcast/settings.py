"""Run configuration: history date range, feature sets and model hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

SERIES_KEY = ("store_id", "product_id")
QUANTILES = (0.1, 0.5, 0.9)
# Placeholder for missing categorical values, such as the city of a store not in the master table.
UNKNOWN_CATEGORY = "DESCONOCIDO"

MAX_TREE_DEPTH = 8


@dataclass(frozen=True)
class DateRange:
    """Trading days from ``start`` to ``end``, inclusive. Weeks are identified by their Monday."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end {self.end}"
            )

    @property
    def weeks(self) -> list[date]:
        """All weeks that overlap the range, including partial weeks."""
        monday = self.start - timedelta(days=self.start.weekday())
        return [
            monday + timedelta(weeks=i)
            for i in range((self.end - monday).days // 7 + 1)
        ]

    @property
    def next_week(self) -> date:
        """The first week after the range: the one to forecast."""
        return self.weeks[-1] + timedelta(weeks=1)

    def extended(self, weeks: int) -> DateRange:
        """Return a copy with the end date shifted by ``weeks`` (earlier if negative)."""
        return DateRange(self.start, self.end + timedelta(weeks=weeks))


@dataclass(frozen=True)
class FeatureSet:
    """A named set of lags and rolling windows, both measured in weeks.

    The ``full`` style uses the calendar panel and adds peer, product and store features. The
    ``compact`` style uses the store-by-product grid and requires only sales data.
    """

    name: str
    lags: tuple[int, ...]
    windows: tuple[int, ...]
    style: str = "full"

    def __post_init__(self) -> None:
        if self.style not in ("full", "compact"):
            raise ValueError(f"style must be 'full' or 'compact', not {self.style!r}")
        for field, values in (("lags", self.lags), ("windows", self.windows)):
            if not values or min(values) < 1 or len(set(values)) < len(values):
                raise ValueError(
                    f"{field} must be different whole numbers from 1 up, not {values}"
                )


TWO_LAGS = FeatureSet("dos_lags", lags=(1, 2), windows=(2,))
FOUR_LAGS = FeatureSet("4_lags", lags=(1, 2, 3, 4), windows=(2, 4))
SIX_LAGS = FeatureSet("6_lags", lags=(1, 2, 3, 4, 6), windows=(2, 4))
COMPACT = FeatureSet("compact", lags=(1, 2, 4), windows=(2, 4, 8), style="compact")
COMPACT_SIX_LAGS = FeatureSet(
    "compact_6_lags", SIX_LAGS.lags, SIX_LAGS.windows, style="compact"
)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for quantile gradient boosting.

    Attributes:
        rounds: Number of boosting rounds. Each fits one tree to the current residuals.
        depth: Tree depth; a tree has ``2 ** depth`` leaves.
        learning_rate: Shrinkage factor applied to each leaf's optimal value.
        l2: L2 regularization. Acts as a per-leaf pseudo-count, shrinking small leaves toward zero.
        random_strength: Noise added to split scores, in units of per-row gradient variance.
        seed: Random seed for the split score noise.
        checkpoint_interval: Rounds between checkpoints, which protect against executor loss.
    """

    rounds: int = 400
    depth: int = 6
    learning_rate: float = 0.05
    l2: float = 5.0
    random_strength: float = 1.0
    seed: int = 42
    checkpoint_interval: int = 100

    def __post_init__(self) -> None:
        for name in ("rounds", "checkpoint_interval"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if not 1 <= self.depth <= MAX_TREE_DEPTH:
            raise ValueError(f"depth must lie between 1 and {MAX_TREE_DEPTH}")
        if not 0 < self.learning_rate <= 1:
            raise ValueError("learning_rate must lie above 0 and be at most 1")
        if min(self.l2, self.random_strength, self.seed) < 0:
            raise ValueError("l2, random_strength and seed cannot be negative")


GRID_BOOSTING = BoostingSettings(rounds=500, learning_rate=0.03, l2=3.0)


@dataclass(frozen=True)
class RunSettings:
    """Configuration for the experiment, training and forecasting jobs."""

    history: DateRange = DateRange(date(2024, 1, 1), date(2024, 3, 31))
    folds: int = 4
    quantiles: tuple[float, ...] = QUANTILES
    candidates: tuple[FeatureSet, ...] = (TWO_LAGS, FOUR_LAGS, SIX_LAGS)
    features: FeatureSet = SIX_LAGS
    boosting: BoostingSettings = BoostingSettings()

    def __post_init__(self) -> None:
        if self.folds < 1:
            raise ValueError("a backtest needs at least one fold")
        if len({features.name for features in self.candidates}) < len(self.candidates):
            raise ValueError("candidate feature sets need different names")
        for features in (*self.candidates, self.features):
            if features.style != "full" or 1 not in features.lags:
                raise ValueError(
                    f"feature set {features.name} needs the full style and lag 1"
                )

    @property
    def validation_weeks(self) -> list[date]:
        """The last ``folds`` weeks of history, each predicted from earlier weeks in a backtest."""
        return self.history.weeks[-self.folds :]


DEFAULTS = RunSettings()
HISTORY = DEFAULTS.history
