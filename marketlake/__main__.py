import sys

from marketlake.cli import main

sys.exit(main())
