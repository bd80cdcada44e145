"""Football match analytics on Spark: metrics, ratings, chemistry and win probabilities."""

from pitchlab.rules import CLASSIC, CORRECTED, Codes, Rules

__all__ = ["CLASSIC", "CORRECTED", "Codes", "Rules"]
