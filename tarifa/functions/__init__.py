"""Column builders: JVM-side expressions for cell values, plus the few Python helpers
(Unicode compatibility normalization, fuzzy name scoring) that Spark has no built-in for."""
