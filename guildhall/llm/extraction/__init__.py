"""Extract the main text of web pages using a conditional random field over each DOM tree."""

from guildhall.llm.extraction.main_text import (
    extract_main_text,
    marked_text,
    train_extractor,
)
from guildhall.llm.extraction.tree_model import TreeModel

__all__ = ["TreeModel", "extract_main_text", "marked_text", "train_extractor"]
