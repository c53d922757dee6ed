"""A quality classifier, co-trained on two views of a document."""

from lotmend.llm.quality.cotraining import (
    CoTrainingSettings,
    QualityModel,
    cotrain,
    drop_low_quality,
    score_documents,
    score_views,
)
from lotmend.llm.quality.views import document_views

__all__ = [
    "CoTrainingSettings",
    "QualityModel",
    "cotrain",
    "document_views",
    "drop_low_quality",
    "score_documents",
    "score_views",
]
