import sys

from terrapanel.cli import main

sys.exit(main())
