"""Collaborative filtering of book ratings on Apache Spark."""

from shelfmate.jobs.recommend import Options, run_item_based, run_user_based
from shelfmate.models.fitting import fit_recommender
from shelfmate.models.neighbors import NeighborModel
from shelfmate.operators.axis import ITEM, USER
from shelfmate.operators.cleaning import clean_ratings
from shelfmate.operators.evaluation import evaluate_lists
from shelfmate.operators.splitting import split_ratings

__all__ = [
    "ITEM",
    "USER",
    "NeighborModel",
    "Options",
    "clean_ratings",
    "evaluate_lists",
    "fit_recommender",
    "run_item_based",
    "run_user_based",
    "split_ratings",
]
