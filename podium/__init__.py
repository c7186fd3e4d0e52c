"""podium: Spark-native analytics for competition results.

Motor racing is the worked example: the library ingests a raw results feed
(results, races, drivers, teams, standings, pit stops), builds typed and
cleaned tables, season and driver features, profiles and reconciles the data,
and fits, tunes, evaluates and explains Spark ML models of who finishes second
in a race and which team wins a season.

Every step takes and returns DataFrames so the work stays distributed from
the scan to the sink.
"""

__version__ = "0.1.0"
