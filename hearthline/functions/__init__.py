"""Column expressions. Arguments typed ``Expression`` accept a ``Column`` or a Spark SQL string."""
