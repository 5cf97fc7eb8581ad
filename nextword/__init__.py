"""nextword: build a ranked next-word model from counted word trigrams on Spark."""

from nextword.plans.model import ModelSettings, build_model, count_corpus, model_frame

__all__ = ["ModelSettings", "build_model", "count_corpus", "model_frame"]
