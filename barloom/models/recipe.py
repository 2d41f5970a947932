"""Feature and target configuration, stored in each bundle so that all jobs prepare data consistently."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from barloom.operators.features import INDICATOR_COLUMNS, feature_names
from barloom.operators.targets import RETURN_COLUMN, build_supervised
from barloom.operators.winsorizing import Caps
from barloom.settings import LAGS, STEPS, require_choice

TARGETS = (RETURN_COLUMN, *INDICATOR_COLUMNS)


@dataclass(frozen=True)
class Recipe:
    """A model's lags, forecast horizon, calendar feature flag, target and winsorization caps.

    The defaults apply to bundles with no stored recipe.
    """

    lags: int = LAGS
    steps: int = STEPS
    calendar: bool = False
    target: str = RETURN_COLUMN
    caps: Caps = Caps()

    def __post_init__(self):
        require_choice("target", self.target, TARGETS)
        if self.lags < 0 or self.steps < 1:
            raise ValueError(f"there can't be {self.lags} lags and {self.steps} steps")

    @classmethod
    def from_json(cls, text: str | None) -> "Recipe":
        """Deserialize ``to_json`` output, returning the default recipe if it is None or empty."""
        fields = json.loads(text or "{}")
        return cls(**fields | {"caps": Caps(**fields.get("caps", {}))})

    def to_json(self) -> str:
        """Serialize the recipe as a JSON object."""
        return json.dumps(asdict(self) | {"caps": self.caps._asdict()})

    @property
    def inputs(self) -> list[str]:
        """The model's input columns. A feature used as the target is replaced by the return column."""
        names = feature_names(self.lags, self.calendar)
        return [RETURN_COLUMN if name == self.target else name for name in names]

    def supervised(self, clean_df: DataFrame, packed: bool = True) -> DataFrame:
        """Winsorize a clean, unclipped panel, then build features and targets with ``build_supervised``."""
        clipped_df = self.caps.apply(clean_df)
        return build_supervised(
            clipped_df,
            lags=self.lags,
            steps=self.steps,
            target=self.target,
            packed=packed,
        )
