"""flightlens: airline customer analytics on Spark DataFrames.

Loads and validates the airline's customer, membership, booking, ticket,
check-in, flight-leg and station feeds; builds dimensions, facts and master
tables; derives features per customer, reservation and departure station;
profiles tables and groups customers with PCA and k-means. Every step is a
plain function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
