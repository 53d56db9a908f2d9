"""Default settings shared by the built-in queries."""

from gapcast.layout import ALGAE_PANEL
from gapcast.operators.features import FeatureSelection, RollingSettings

LAYOUT = ALGAE_PANEL
ROLLING = RollingSettings(windows=(3,), statistics=("mean",))
MODEL_INPUTS = FeatureSelection().inputs(LAYOUT, ROLLING)
SEED = 42
