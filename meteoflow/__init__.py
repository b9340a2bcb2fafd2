"""meteoflow: weather-station analytics on Spark.

Climate summaries, Gaussian-kernel temperature forecasts, bandwidth selection
on held-out readings, ingestion of delivered text files and streaming upkeep of
the summaries, all as DataFrame plans that Spark optimises and distributes.

``meteoflow.operators`` holds DataFrame-in, DataFrame-out building blocks;
``meteoflow.plans`` holds ready jobs over a folder of stored tables;
``meteoflow.streaming`` keeps results current as rows arrive.
"""

__version__ = "0.1.0"
