SELECT topic, seq, if(reason IS NULL, doc, NULL) AS doc, reason FROM decoded
