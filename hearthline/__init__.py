"""Tax units, policy scenarios and poverty estimates from household-survey microdata, on Spark."""

from hearthline.parameters import Area, BuildOptions, Comparison, DependencyRules

__all__ = ["Area", "BuildOptions", "Comparison", "DependencyRules"]
