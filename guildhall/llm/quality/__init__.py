"""Quality filtering with weak supervision, using only built-in Spark functions."""

from guildhall.llm.quality.scoring import QualityScores, score_quality

__all__ = ["QualityScores", "score_quality"]
