"""tablesynth: seeded synthetic tables and their preparation, as Spark jobs.

Generators, samplers, membership flags, random foreign keys, cleaning loads and
text/CSV I/O, all built from DataFrame operations so they run unchanged from a
laptop to a large cluster. Random values are keyed on (seed, tag, row key), so a
result never depends on partitioning or on how often a plan is recomputed.
"""

__version__ = "0.1.0"
