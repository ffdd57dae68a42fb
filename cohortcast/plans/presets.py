"""Standard model presets. Derive your own with `dataclasses.replace` or `Preset.with_settings`."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from cohortcast.models.boosting import BoostingSettings
from cohortcast.models.forest import ForestSettings
from cohortcast.models.linear import LinearSettings
from cohortcast.models.network import NetworkSettings
from cohortcast.operators.splits import FOLD_SEED, HOLDOUT_SEED
from cohortcast.operators.tokens import APP, BRAND, HANDSET_FAMILIES, LOCAL_HOUR, MODEL
from cohortcast.plans.features import FAMILIES_WITH_HOURS, STANDARD_FAMILIES


@dataclass(frozen=True)
class Holdout:
    """Holdout split: train on a random `train_percent` of the labelled devices and validate on the rest (fold 0)."""

    train_percent: int
    seed: int = HOLDOUT_SEED


@dataclass(frozen=True)
class StratifiedKFold:
    """Stratified k-fold split. A job that trains a single model holds out fold 0."""

    n_folds: int
    seed: int = FOLD_SEED


@dataclass(frozen=True)
class Preset:
    """Model settings, a validation strategy and, for token models, the families and percentage of tokens to select."""

    name: str
    settings: BoostingSettings | ForestSettings | LinearSettings | NetworkSettings
    validation: Holdout | StratifiedKFold
    families: tuple[str, ...] = STANDARD_FAMILIES
    keep_percent: int = 100
    refit_rounds: int | None = None

    def with_settings(self, **overrides) -> Preset:
        """Return a copy with model settings or `keep_percent` overridden. Unknown settings raise ValueError."""
        keep_percent = overrides.pop("keep_percent", self.keep_percent)
        known = [setting.name for setting in fields(self.settings)]
        if unknown := sorted(set(overrides) - set(known)):
            raise ValueError(
                f"{type(self.settings).__name__} has no {', '.join(unknown)}; it has {', '.join(known)}"
            )
        return replace(
            self,
            settings=replace(self.settings, **overrides),
            keep_percent=keep_percent,
        )


FOREST_DENSE = Preset(
    "forest_dense", ForestSettings(n_trees=2_000, max_depth=30), Holdout(75)
)

BOOSTED_DENSE = Preset(
    "boosted_dense",
    BoostingSettings(
        learning_rate=0.3,
        max_depth=6,
        max_rounds=500,
        patience=20,
        row_share=0.7,
        column_share=0.7,
    ),
    Holdout(75),
)
BOOSTED_TOKENS = Preset(
    "boosted_tokens",
    BoostingSettings(
        learning_rate=0.02,
        max_depth=6,
        max_rounds=1_000,
        patience=40,
        l1_penalty=3,
        min_child_weight=2.2,
        row_share=0.7,
        column_share=0.7,
    ),
    Holdout(90),
)
BOOSTED_FOLDS = Preset(
    "boosted_folds",
    BoostingSettings(
        learning_rate=0.07,
        max_depth=6,
        max_rounds=60,
        patience=25,
        l1_penalty=3,
        column_share=0.8,
    ),
    StratifiedKFold(7),
)

LINEAR_TOKENS = Preset(
    "linear_tokens",
    LinearSettings(learning_rate=0.02, l1_penalty=3, max_rounds=300, patience=25),
    Holdout(90),
)
LINEAR_PHONE = Preset(
    "linear_phone",
    LinearSettings(learning_rate=0.1, l1_penalty=1, max_rounds=100, patience=25),
    Holdout(90),
    families=(BRAND, MODEL),
    refit_rounds=40,
)
LINEAR_FOLDS = Preset(
    "linear_folds",
    LinearSettings(learning_rate=0.07, l1_penalty=3, max_rounds=60, patience=25),
    StratifiedKFold(7),
)

NETWORK_APPS = Preset(
    "network_apps",
    NetworkSettings(),
    StratifiedKFold(10),
    families=(BRAND, MODEL, APP),
    keep_percent=23,
)
NETWORK_LABELS = Preset(
    "network_labels", NetworkSettings(), StratifiedKFold(10), keep_percent=23
)
NETWORK_HOURS = Preset(
    "network_hours",
    NetworkSettings(hidden_units=(512,), patience=None),
    StratifiedKFold(10),
    families=(BRAND, MODEL, APP, LOCAL_HOUR),
    keep_percent=23,
)
NETWORK_LABELS_HOURS = Preset(
    "network_labels_hours",
    NetworkSettings(patience=4),
    StratifiedKFold(3),
    families=FAMILIES_WITH_HOURS,
    keep_percent=23,
)
NETWORK_PHONE = Preset(
    "network_phone",
    NetworkSettings(learning_rate=0.001, batch_size=512, max_epochs=40),
    StratifiedKFold(10),
    families=HANDSET_FAMILIES,
)
NETWORK_FOLDS = Preset(
    "network_folds",
    NetworkSettings(
        batch_size=2_048, max_epochs=60, patience=1, loss_weights=(1.0, 0.5, 0.5)
    ),
    StratifiedKFold(7),
    keep_percent=27,
)

PRESETS = {
    preset.name: preset
    for preset in (
        FOREST_DENSE,
        BOOSTED_DENSE,
        BOOSTED_TOKENS,
        BOOSTED_FOLDS,
        LINEAR_TOKENS,
        LINEAR_PHONE,
        LINEAR_FOLDS,
        NETWORK_APPS,
        NETWORK_LABELS,
        NETWORK_HOURS,
        NETWORK_LABELS_HOURS,
        NETWORK_PHONE,
        NETWORK_FOLDS,
    )
}
