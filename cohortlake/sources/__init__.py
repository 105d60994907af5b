"""Source readers and lake writers."""

from cohortlake.sources.catalog import Sources, SourceSpec
from cohortlake.sources.lake import Lake, LakeSpec, Zone

__all__ = ["Lake", "LakeSpec", "SourceSpec", "Sources", "Zone"]
