"""Folders of the jobs' intermediate and output files (see :mod:`encore.storage`)."""

from encore.storage import run_folder, shared_root

__all__ = ["run_folder", "shared_root"]
