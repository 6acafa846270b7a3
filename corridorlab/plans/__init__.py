"""End-to-end report jobs; each public function takes ``(spark, folder)``."""
