"""corpusgraph: text-corpus and link-graph analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   readers of raw inputs (book files, article and link dumps, title
                lists, saved term tables) and writers of the job outputs;
* ``functions`` column expressions for cleaning, tokenising and ordering;
* ``operators`` DataFrame-to-DataFrame operators: n-gram profiles, TF-IDF,
                summaries, PageRank, link-farm analysis, graph statistics,
                similarity and sketches;
* ``plans``     ready-made queries and jobs over a folder of input tables;
* ``streaming`` incremental and streaming forms of the profile and count jobs.
"""

__version__ = "0.1.0"
