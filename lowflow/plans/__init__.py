"""End-to-end products of the drought report, each a function of DataFrames.

``history`` builds the wide table and the classified history every other
product starts from; ``latest``, ``summaries``, ``timelines`` and ``report``
derive the map and chart tables; ``quality`` audits the raw tables;
``refresh`` stores a whole run; ``jobs`` binds each product to a folder of
tables.
"""
