"""Column expressions for the business rules, built from Spark functions only."""

from tillbook.functions.rules import *
