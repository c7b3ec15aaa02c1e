"""Apache Spark pipeline that loads quarterly game sales reports into a validated star schema."""
