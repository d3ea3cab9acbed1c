"""Intermediate table helpers for jobs that must limit how many corpus copies they keep on disk."""

from edgeloom.scratch import SHUFFLE_CLEANUP, Scratch, freeing_shuffles, settle

__all__ = ["SHUFFLE_CLEANUP", "Scratch", "freeing_shuffles", "settle"]
