"""Language identification with one Kneser-Ney character model per language."""

from guildhall.llm.language.identifier import UNDETERMINED, LanguageIdentifier
from guildhall.llm.language.training import TrainingSettings, train_identifier

__all__ = ["UNDETERMINED", "LanguageIdentifier", "TrainingSettings", "train_identifier"]
