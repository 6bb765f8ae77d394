"""Entity resolution: horse ids, duplicate detection, pedigrees and person name variants."""
