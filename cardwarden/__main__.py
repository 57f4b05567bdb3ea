from cardwarden.cli import main

raise SystemExit(main())
